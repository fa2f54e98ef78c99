"""Statistical and machine learning models of price, mileage and buyer segments."""
