"""Parse landed pages into ads and raw listings, and use the ads to select links to fetch."""
