"""Builders for small marketplace test datasets. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake.specs import (
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASURE_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
    SPECS,
)

Records = Sequence[Mapping[str, object]]

EDGE_CASE_TEXTS = (
    None,
    "",
    "  ",
    "\t",
    " padded ",
    "01037",
    "a,b",
    '"',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "gap\n\nbetween",
    "lone\rreturn",
    "#hash",
    "null",
    "ação 📦",
    'long, "quoted"\n' * 1_500,
)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Build records keyed by the space-separated `columns`. Omitted table columns will be null."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_arrow_table(table_name: str, rows: Records) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SPECS[table_name].schema))


def build_source(spark: SparkSession, **tables: Records) -> dict[str, DataFrame]:
    """Build an in-memory source containing only the given tables."""
    return {
        name: spark.createDataFrame(build_arrow_table(name, rows))
        for name, rows in tables.items()
    }


def write_export(export_dir: Path, tables: Mapping[str, Records]) -> str:
    """Write a Parquet export and return its path. Omitted tables are written empty."""
    for name, spec in SPECS.items():
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            export_dir / spec.parquet_name,
        )
    return str(export_dir)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)


@contextmanager
def joined_rows(monkeypatch, module) -> Iterator[list[int]]:
    """Record the output row count of each `lookup` call that `module` makes within the context."""
    row_counts, original_lookup = [], module.lookup

    def lookup_spy(*args):
        joined_df = original_lookup(*args)
        row_counts.append(joined_df.count())
        return joined_df

    with monkeypatch.context() as patch:
        patch.setattr(module, "lookup", lookup_spy)
        yield row_counts


def make_square_ring(
    west: float, south: float, side_length: float
) -> list[list[float]]:
    east = west + side_length
    north = south + side_length
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def boundaries() -> str:
    """Return GeoJSON for two states: a polygon with a hole and a multipolygon that overlaps it."""
    geometries = {
        "BB": ("Polygon", [make_square_ring(0, 0, 10), make_square_ring(4, 4, 2)]),
        "AA": (
            "MultiPolygon",
            [[make_square_ring(8, 8, 4)], [make_square_ring(-5, -5, 3)]],
        ),
    }
    features = [
        {
            "type": "Feature",
            "properties": {"code": code, "name": f"São {code}"},
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
        for code, (geometry_type, coordinates) in geometries.items()
    ]
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)


class _DirtyValueGenerator(random.Random):
    """Random generator that mixes mostly valid values with realistic data quality issues."""

    def key(self, prefix: str, cardinality: int, hot_share: float = 0.0) -> str | None:
        if self.random() < hot_share:
            return f"{prefix}0"
        valid_key = f"{prefix}{self.randrange(cardinality)}"
        return self.mostly(
            valid_key, None, "", "  ", "\t", f" {valid_key}", valid_key.upper()
        )

    def mostly(self, valid_value: object, *edge_cases: object) -> object:
        return valid_value if self.random() < 0.85 else self.choice(edge_cases)

    def instant(self, days: int = 800) -> datetime:
        return utc(2017, 1, 1) + timedelta(hours=6 * self.randrange(4 * days))

    def times(self, columns: Sequence[str]) -> dict[str, object]:
        start, timestamps = self.instant(), {}
        for stage, column in enumerate(columns):
            text = f"{start + timedelta(hours=stage * self.randint(-20, 300)):%Y-%m-%d %H:%M:%S}"
            format_variants = (
                text[:4],
                text[:7],
                text[:10],
                text.replace(" ", "T"),
                f" {text}.25 ",
            )
            invalid_values = (
                None,
                "",
                "soon",
                "03/02/2018",
                "0000-00-00 00:00:00",
                "2018-02-30",
            )
            timestamps[column] = self.mostly(text, *format_variants, *invalid_values)
        return timestamps

    def amount(self) -> float | None:
        return self.mostly(
            self.randrange(20_000) / 100, None, 0.0, -7.5, 0.125, 9.999, 1e7
        )

    def place(self, column_prefix: str) -> dict[str, object]:
        return {
            f"{column_prefix}_zip_code_prefix": self.key("0", 8, hot_share=0.3),
            f"{column_prefix}_city": self.choice(["são x", "SAO X", "y", "", None]),
            f"{column_prefix}_state": self.mostly(
                self.choice("ABCDEFGHIJKL") * 2, None, "aa"
            ),
        }

    def order(self, num_order_ids: int) -> dict[str, object]:
        return {
            "order_id": self.key("o", num_order_ids, hot_share=0.1),
            "customer_id": self.key("c", 60, hot_share=0.3),
            "order_status": self.mostly(
                "delivered", None, "shipped", "Delivered", "delivered "
            ),
            **self.times(ORDER_TIMESTAMP_COLUMNS),
        }


def generate_edge_case_rows() -> dict[str, Records]:
    """Generate all tables with nulls, blank and hot keys, conflicts, duplicates and bad timestamps."""
    rng = _DirtyValueGenerator(1)

    def generate_rows(count: int, row_factory) -> list[dict]:
        rows = [row_factory(index) for index in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def make_item(_: int) -> dict:
        return {
            "order_id": rng.key("o", 320, hot_share=0.3),
            "order_item_id": rng.choice([1, 2, None]),
            "product_id": rng.key("p", 45, hot_share=0.3),
            "seller_id": rng.key("s", 4),
            "price": rng.amount(),
            "freight_value": rng.amount(),
            **rng.times(["shipping_limit_date"]),
        }

    def make_payment(_: int) -> dict:
        return {
            "order_id": rng.key("o", 320, hot_share=0.1),
            "payment_sequential": rng.choice([1, 2, None]),
            "payment_type": rng.mostly(
                rng.choice(["card", "slip"]), None, "CARD", " card"
            ),
            "payment_installments": rng.choice([1, 3, None]),
            "payment_value": rng.amount(),
        }

    def make_review(_: int) -> dict:
        return {
            "review_id": rng.key("r", 400),
            "order_id": rng.key("o", 320, hot_share=0.05),
            "review_score": rng.mostly(rng.randint(1, 5), None, 0, 10),
            "review_comment_message": rng.choice(EDGE_CASE_TEXTS),
            **rng.times(REVIEW_TIMESTAMP_COLUMNS),
        }

    def make_product(_: int) -> dict:
        measures = {
            name: rng.mostly(rng.randint(1, 900), None, 0)
            for name in PRODUCT_MEASURE_COLUMNS
        }
        keys = {
            "product_id": rng.key("p", 40),
            "product_category_name": rng.key("n", 20),
        }
        return keys | measures

    def make_customer(_: int) -> dict:
        keys = {
            "customer_id": rng.key("c", 55, 0.03),
            "customer_unique_id": rng.key("b", 40),
        }
        return keys | rng.place("customer")

    def make_geolocation(_: int) -> dict:
        lat, lng = (
            rng.mostly(rng.randrange(-6, 13) + 0.5, None, 200.0) for _ in range(2)
        )
        return {
            "geolocation_lat": lat,
            "geolocation_lng": lng,
            **rng.place("geolocation"),
        }

    def make_order_update(index: int) -> dict:
        return {
            "update_id": index,
            "extracted_at": rng.instant(days=45),
            **rng.order(340),
        }

    def make_lake_object(index: int) -> dict:
        prefixes = [
            "raw/rds/a",
            "raw/ec2/b",
            "raw/url",
            "raw/rds_old/a",
            "RAW/url/a",
            "refined/é",
        ]
        name = rng.mostly(f"part {index}", f"_{index}", f".{index}.crc", f"{index}/")
        return {
            "bucket_name": f"lake{rng.choice([0, rng.randrange(25)])}",
            "object_key": f"{rng.choice(prefixes)}/{name}",
            "size_bytes": rng.choice([0, 256, 768, 5 * 10**10]),
            "last_modified": utc(2018, 1, 30)
            + timedelta(minutes=10 * rng.randrange(400)),
        }

    translations = [(f"n{n}", f"category {n}") for n in range(17)]
    translations += [
        ("n0", "category 0"),
        ("n1", "other"),
        ("n17", None),
        (" ", "blank"),
    ]
    return {
        "orders": generate_rows(500, lambda _: rng.order(300)),
        "customers": generate_rows(90, make_customer),
        "order_items": generate_rows(1_200, make_item),
        "order_payments": generate_rows(400, make_payment),
        "order_reviews": generate_rows(500, make_review),
        "products": generate_rows(70, make_product),
        "sellers": generate_rows(
            10, lambda _: {"seller_id": rng.key("s", 4), **rng.place("seller")}
        ),
        "geolocation": generate_rows(200, make_geolocation),
        "category_translation": records(
            "product_category_name product_category_name_english", *translations
        ),
        "order_updates": generate_rows(250, make_order_update),
        "lake_objects": [make_lake_object(index) for index in range(200)],
        "source_files": _generate_edge_case_files(),
    }


def _generate_edge_case_files() -> list[dict]:
    files = [
        (
            "a.csv",
            "order_reviews",
            '\ufeff\r\n Review ID ,note,n\r\nr1,"x\r\n""y"",z",1\r\n\r\nr2',
        ),
        (
            "b.csv",
            "order_reviews",
            "n,review_id,at\n3000000000,r3,2018-01-02 03:04:05,surplus\n",
        ),
        (
            "c.csv",
            "order_payments",
            'value,x-Y,A  B\n1.5,"1,5",2018-02-30 00:00:00\n-2,,\n',
        ),
        ("clash.csv", "order_payments", "Order ID,order_id,value\no1,o2,word\n"),
        ("empty.csv", "geolocation", ""),
        ("header.csv", "geolocation", "lat,lng\n"),
        ("states.geojson", "state_boundaries", boundaries()),
    ]
    rows = records("file_name table_name content", *files)
    return [row | {"modified_at": utc(2018, 1, 1)} for row in rows]
