"""Brute-force reference implementations of the queries that SQL can't express. Each takes a folder of input tables."""

import csv
import io
import math
import re
import unicodedata
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from html.parser import HTMLParser
from itertools import pairwise
from statistics import median_low

import numpy as np
from forecourt.schemas import MARKET_KEYS, RAW_FIELDS
from tests.support import read_table, run_reference_sql


def distinct(rows):
    return list({tuple(row.values()): row for row in rows}.values())


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def sort_rows(rows, *keys):
    return sorted(rows, key=lambda row: [row[key] for key in keys])


def select_fields(row, *keys):
    return {key: row[key] for key in keys}


class Node:
    def __init__(self, tag="", attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def select(self, tag, attribute, value, match_token):
        for child in self.children:
            if isinstance(child, Node):
                attribute_value = child.attributes.get(attribute) or ""
                if child.tag == tag and value in (
                    attribute_value.split() if match_token else [attribute_value]
                ):
                    yield child
                yield from child.select(tag, attribute, value, match_token)

    def text_of(self, *selector):
        return next((node.text().strip() for node in self.select(*selector)), None)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node()]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "meta", "img", "hr", "input"):
            self.path.append(self.path[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, attrs))

    def handle_endtag(self, tag):
        if depths := [depth for depth, node in enumerate(self.path) if node.tag == tag]:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_html(html):
    builder = TreeBuilder()
    builder.feed(html)
    # Ignore a truncated tag at the end of the page, which some Python versions would emit as text.
    if re.match("</?[a-zA-Z!]", builder.rawdata):
        return builder.path[0]
    builder.close()
    return builder.path[0]


def was_served(page):
    return (
        page["html"] is not None
        and page["http_status"] is not None
        and page["http_status"] < 400
    )


def extract_ads(page):
    """Return all ads on a page. `link` is None if the ad's href is missing or empty."""
    return [
        {
            **select_fields(page, "scan_id", "page_num"),
            "ad_num": ad_num,
            "link": (
                "https://cars.example" + ad.attributes["href"]
                if ad.attributes.get("href")
                else None
            ),
            "price_raw": ad.text_of("span", "class", "bfe6oav", True),
        }
        for ad_num, ad in enumerate(
            parse_html(page["html"]).select("a", "class", "c15fd2pn", True), 1
        )
    ]


def listing_page_ads(folder):
    pages = filter(was_served, distinct(read_table(folder, "listing_pages")))
    return [ad for page in pages for ad in extract_ads(page) if ad["link"]]


def read_scan(pages):
    """Read one scan's pages in order. Return the number of pages read, the ads with links, and the stop reason."""
    pages_by_num = {page["page_num"]: page for page in pages}
    ads = []
    for page_num in range(1, 1000):
        page = pages_by_num.get(page_num)
        reason = (
            "missing"
            if not page
            else (
                "error"
                if not was_served(page)
                else None if extract_ads(page) else "empty"
            )
        )
        if reason:
            return page_num - 1, ads, reason
        ads += [ad for ad in extract_ads(page) if ad["link"]]
    return 999, ads, "cap"


def scan_page_limit(folder):
    for (scan_id,), pages in group_rows(
        distinct(read_table(folder, "listing_pages")), "scan_id"
    ).items():
        n_read, ads, reason = read_scan(pages)
        n_ignored = len(pages) - n_read
        yield dict(
            scan_id=scan_id,
            pages_read=n_read,
            ads_read=len(ads),
            pages_ignored=n_ignored,
            stop_reason=reason,
        )


def select_ads_to_fetch(pages, state):
    for scan_pages in group_rows(pages, "scan_id").values():
        change_flags = ""
        for ad in read_scan(scan_pages)[1]:
            change_flags += (
                "="
                if ad["price_raw"] is not None
                and ad["price_raw"] == state.get(ad["link"])
                else "!"
            )
            if change_flags[-1] == "!" and "=" * 40 not in change_flags:
                yield ad


def read_saved_state(folder):
    return {
        row["link"]: row["price_raw"]
        for row in sort_rows(read_table(folder, "listing_state"), "line_no")
    }


def links_to_fetch(folder):
    state = read_saved_state(folder)
    ads = sort_rows(
        select_ads_to_fetch(read_table(folder, "listing_pages"), state),
        "scan_id",
        "page_num",
        "ad_num",
    )
    for (link,), (first_ad, *_) in group_rows(ads, "link").items():
        yield {
            **first_ad,
            "change_type": "UPDATE" if link in state else "NEW",
            "old_price_raw": state.get(link),
        }


def parse_csv_records(content):
    # Python's CSV reader treats a lone CR as a line ending, so temporarily replace it with a private-use character.
    cr_placeholder = chr(0xE000)
    text = (content or "").removeprefix(chr(0xFEFF)).replace("\r", cr_placeholder)
    records = [
        record for record in csv.reader(io.StringIO(text, newline="\n")) if record
    ][1:]
    return [
        {
            field: value.replace(cr_placeholder, "\r") or None
            for field, value in zip(RAW_FIELDS, record + [""] * 14)
        }
        for record in records
    ]


def bronze_csv_read(folder):
    for file in distinct(read_table(folder, "bronze_files")):
        for record_no, record in enumerate(parse_csv_records(file["content"]), 1):
            yield {"file_id": file["file_id"], "record_no": record_no, **record}


def cleaned(record):
    """Clean and type-cast a raw record. Return None if it fails validation."""

    def parse_int(text, bits):
        match = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text or "", re.ASCII)
        return (
            int(match[1]) if match and -(2**bits) <= int(match[1]) < 2**bits else None
        )

    title = record["title"] and "".join(
        c
        for c in record["title"]
        if unicodedata.category(c)[0] in "LN" or c in " \t\n\v\f\r"
    )
    row = {
        **select_fields(record, "link", "brand", "model"),
        "price": parse_int(
            (record["price_raw"] or "").replace(".", "").replace(" đ", ""), 63
        ),
        "km_driven": parse_int(record["mileage"], 63),
        "year": parse_int(record["model_year"], 31),
        "location": (record["address"] or "").split(",")[-1].strip(" ") or None,
        "transmission": record["gearbox"],
        "fuel_type": record["fuel"],
    }
    if None in row.values() or not (
        re.match("https?://", row["link"]) and 5e7 <= row["price"] <= 5e9
    ):
        return None
    return (
        {**row, "title": title and " ".join(title.split())}
        if row["km_driven"] > 0
        else None
    )


def rescued_listings(folder):
    fixes_by_row = group_rows(
        run_reference_sql("recover_misread_numbers", folder), "row_id"
    )
    failed_rules = {
        row["row_id"]: row["failed_rules"]
        for row in run_reference_sql("reject_quarantine", folder)
    }
    for row in distinct(read_table(folder, "bronze_listings")):
        recovered = cleaned(
            row
            | {
                fix["field"]: str(fix["tolerant_value"])
                for fix in fixes_by_row[row["row_id"],]
            }
        )
        if recovered and not cleaned(row):
            yield {
                "row_id": row["row_id"],
                "failed_rules": failed_rules[row["row_id"]],
                **recovered,
            }


def bronze_file_guards(folder):
    for file in distinct(read_table(folder, "bronze_files")):
        size = None if file["content"] is None else len(file["content"].encode())
        records = parse_csv_records(file["content"]) if size and size >= 10 else []
        links = {row["link"] for row in map(cleaned, records) if row}
        checks = {
            "missing": size is None,
            "too_small": (size or 0) < 10,
            "no_rows": not records,
        }
        verdict = next(
            name
            for name, is_met in {
                **checks,
                "no_clean_rows": not links,
                "merge": True,
            }.items()
            if is_met
        )
        counts = dict(size_bytes=size, raw_rows=len(records), clean_rows=len(links))
        yield dict(file_id=file["file_id"], **counts, verdict=verdict)


def merge_batches(cars, batches):
    cars_by_link = {row["link"]: row for row in cars}
    for batch in batches:
        for link, row in {
            row["link"]: row for row in map(cleaned, batch) if row
        }.items():
            cars_by_link[link] = {**cars_by_link.get(link, row), "price": row["price"]}
    return list(cars_by_link.values())


def silver_job(folder):
    files = sort_rows(read_table(folder, "bronze_files"), "landed_at", "file_id")
    return merge_batches(
        read_table(folder, "silver_cars"),
        [parse_csv_records(file["content"]) for file in files],
    )


def stream_file_intake(folder):
    files = distinct(read_table(folder, "bronze_files"))
    all_records = [
        {**record, "file": file["file_id"], "day": file["landed_at"].date()}
        for file in files
        for record in parse_csv_records(file["content"])
    ]
    for (day,), records in group_rows(all_records, "day").items():
        links = {record["link"] for record in records} - {None}
        yield dict(
            landed_date=day,
            files=len(group_rows(records, "file")),
            records=len(records),
            links=len(links),
        )


def trimmed_market_baseline(folder):
    for market_key, cars in group_rows(
        read_table(folder, "silver_cars"), *MARKET_KEYS
    ).items():
        if len(cars) < 5:
            continue
        prices_by_round = [[car["price"] for car in cars]]
        while len(prices_by_round) < 2 or prices_by_round[-1] != prices_by_round[-2]:
            prices = prices_by_round[-1]
            mean = Fraction(sum(prices), len(prices))
            variance = sum((price - mean) ** 2 for price in prices) / (len(prices) - 1)
            prices_by_round.append(
                [price for price in prices if (price - mean) ** 2 <= 9 * variance]
            )
        counts = dict(
            rounds=len(prices_by_round) - 2,
            kept=len(prices),
            removed=len(cars) - len(prices),
        )
        price_stats = dict(
            min_price=min(prices),
            median_price=median_low(prices),
            max_price=max(prices),
        )
        yield {**dict(zip(MARKET_KEYS, market_key)), **counts, **price_stats}


def location_price_levels(folder):
    """Estimate location price levels by ridge regression on individual listings, demeaned within each market."""
    cars = read_table(folder, "silver_cars")
    locations = sorted({car["location"] for car in cars})
    design = [np.eye(len(locations))]
    target = [np.zeros(len(locations))]
    for market_cars in group_rows(cars, *MARKET_KEYS).values():
        one_hot = np.array(
            [[car["location"] == name for name in locations] for car in market_cars],
            float,
        )
        log_prices = np.log([car["price"] for car in market_cars])
        design.append(one_hot - one_hot.mean(axis=0))
        target.append(log_prices - log_prices.mean())
    for name, effect in zip(
        locations, np.linalg.lstsq(np.vstack(design), np.concatenate(target))[0]
    ):
        yield dict(
            location=name,
            listings=sum(car["location"] == name for car in cars),
            price_level=math.exp(effect),
        )


def depreciation_fit(folder):
    valid_cars = [
        c
        for c in read_table(folder, "silver_cars")
        if 1980 <= c["year"] <= 2026 and c["km_driven"] <= 10**6
    ]
    for (brand, model), cars in group_rows(valid_cars, "brand", "model").items():
        design = [[1, 2026 - car["year"], car["km_driven"] / 10_000] for car in cars]
        coefs, _, rank, _ = np.linalg.lstsq(
            design, np.log([car["price"] for car in cars])
        )
        if len(cars) >= 30:
            names = ("new_price", "retention_per_year", "retention_per_10000_km")
            fit = {
                name: math.exp(coef) if rank == 3 else None
                for name, coef in zip(names, coefs)
            }
            yield {"brand": brand, "model": model, "listings": len(cars), **fit}


def repeat_listing_price_index(folder):
    prices = defaultdict(dict)
    for row in sort_rows(
        run_reference_sql("valid_rows", folder), "crawled_at", "row_id"
    ):
        prices[row["link"]][
            row["crawled_at"].date() - timedelta(row["crawled_at"].weekday())
        ] = row["price"]
    weeks = sorted({week for by_week in prices.values() for week in by_week})
    pairs = [
        (a, b, math.log(by_week[b] / by_week[a]))
        for by_week in prices.values()
        for a, b in pairwise(by_week)
    ]
    design = np.array(
        [[(week == b) - (week == a) for week in weeks] for a, b, _ in pairs]
    )
    levels = np.linalg.lstsq(
        design.reshape(len(pairs), len(weeks)),
        np.array([growth for _, _, growth in pairs]),
    )[0]
    connected_weeks = set(weeks[:1])
    for _ in weeks:
        connected_weeks |= {
            week for a, b, _ in pairs if connected_weeks & {a, b} for week in (a, b)
        }
    for week, level in zip(weeks, levels):
        price_index = (
            100 * math.exp(level - levels[0]) if week in connected_weeks else None
        )
        yield dict(
            week_start=week,
            pairs=sum(week in pair[:2] for pair in pairs),
            price_index=price_index,
        )
