"""Tests for file and database readers and writers. Data must round-trip unchanged."""

import csv
import itertools
import json
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from marketlake.audits.files import (
    clean_column_names,
    read_csv_source,
    expected_tables_status,
    file_manifest,
)
from marketlake.session import settings
from marketlake.sources import geojson, listing
from marketlake.sources.csv_tables import (
    read_csv_as_strings,
    read_csv,
    scan_large_file,
    write_csv,
)
from marketlake.sources.deliveries import read_splits, scan_folder
from marketlake.sources.json_lines import write_json
from marketlake.sources.large_csv import UnclosedQuoteError
from marketlake.sources.listing import FileSet, list_files
from marketlake.sources.parquet import write_table
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import SELLERS
from tests.builders import (
    EDGE_CASE_TEXTS,
    to_multiset,
    boundaries,
    collect_rows,
    utc,
    write_files,
)

SCHEMA = "first STRING, amount DOUBLE, last STRING"
ROWS = [
    (first, amount, last)
    for (first, last), amount in zip(
        itertools.product(EDGE_CASE_TEXTS, repeat=2),
        itertools.cycle([None, 0.1, -1e-7, 1e21]),
    )
]
TINY_PARTITIONS = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.files.openCostInBytes": 1,
}


@pytest.fixture
def awkward(spark):
    return create_summary_df(spark, ROWS, SCHEMA)


@pytest.fixture(params=["mounted", "store"])
def address(request, spark, tmp_path):
    """Return a function that maps a test directory to a local or Hadoop ViewFs URI."""
    if request.param == "mounted":
        return lambda directory: f"file://{directory}/"
    mount_table = f"store{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./in"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return (
        lambda directory: f"viewfs://{mount_table}/in/{os.path.relpath(directory, tmp_path)}"
    )


class TestCsv:
    def test_values_round_trip_and_second_write_overwrites(
        self, spark, awkward, tmp_path
    ):
        for _ in range(2):
            write_csv(awkward, str(tmp_path))
        assert to_multiset(
            read_csv(spark, str(tmp_path), awkward.schema)
        ) == to_multiset(ROWS)

    def test_explicit_schema_preserves_leading_zero_unlike_inference(
        self, spark, tmp_path
    ):
        text = "\ufeffExtra, Seller Zip Code Prefix ,SELLER_ID\r\n7,01037,s1\r\n"
        path = write_files(tmp_path, {"sellers.csv": text})
        assert collect_rows(read_csv_as_strings(spark, path, SELLERS)) == [
            ("7", "01037", "s1")
        ]
        assert collect_rows(read_csv(spark, path)) == [(7, 1037, "s1")]

    def test_mismatched_headers_raise(self, spark, tmp_path):
        files = {
            "a.csv": "seller_id,seller_city\ns,c\n",
            "b.csv": "seller_city,seller_id\nc,s\n",
        }
        with pytest.raises(Exception, match="CSV header does not conform"):
            read_csv_as_strings(spark, write_files(tmp_path, files), SELLERS).collect()


class TestLargeCsv:
    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    @pytest.mark.parametrize("note", ['plain, "quoted"', 'two\r\n\n"lines"\r' * 5])
    def test_single_file_is_split_across_partitions(
        self, spark, tmp_path, note, line_end
    ):
        rows = [(f"r{n % 900}", n % 900 / 4, note) for n in range(1_500)]
        with open(
            tmp_path / "large.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("First", "amount", "last"), (), *rows]
            )
        no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": False}
        with settings(spark, TINY_PARTITIONS | no_coalescing):
            df = read_csv(
                spark, str(tmp_path / "large.csv"), StructType.fromDDL(SCHEMA)
            )
            actual_rows = collect_rows(df.selectExpr("*", "spark_partition_id()"))
        assert to_multiset(row[:-1] for row in actual_rows) == to_multiset(rows)
        assert (
            max(to_multiset(row[-1:] for row in actual_rows).values()) < len(rows) / 4
        )

    def test_values_round_trip(self, spark, awkward, tmp_path):
        write_csv(awkward.coalesce(2), str(tmp_path))
        with settings(
            spark, TINY_PARTITIONS | {"spark.sql.files.maxPartitionBytes": "20k"}
        ):
            assert to_multiset(
                read_csv(spark, str(tmp_path), awkward.schema)
            ) == to_multiset(ROWS)

    @pytest.mark.parametrize("sizes", [{}, TINY_PARTITIONS], ids=["small", "large"])
    @pytest.mark.parametrize(
        ("written", "line_end", "value"),
        [
            ('"y\nz"', "\n", "y\nz"),
            ('"a\r\nb\r"', "\r\n", "a\r\nb\r"),
            ('tv 32" wide', "\r\n", 'tv 32" wide'),
        ],
    )
    def test_split_size_does_not_affect_rows_or_inferred_types(
        self, spark, tmp_path, sizes, written, line_end, value
    ):
        lines = ["n,size,note", *(f'{n},{n}",{written}' for n in range(1_500))]
        path = write_files(tmp_path, {"table.csv": line_end.join(lines)})
        with settings(spark, sizes):
            assert to_multiset(read_csv(spark, path)) == to_multiset(
                (n, f'{n}"', value) for n in range(1_500)
            )

    @pytest.mark.parametrize("sizes", [{}, TINY_PARTITIONS], ids=["small", "large"])
    @pytest.mark.parametrize(
        ("header", "end", "problem"),
        [
            ("first,amount,last", 'x,1,"open\n', "ends inside a quoted field"),
            ("last,amount,first", "", "header does not conform"),
            ("first,amount,last", 'x,"12,50",y', "no double: 12,50"),
        ],
    )
    def test_malformed_file_raises_instead_of_dropping_rows(
        self, spark, tmp_path, sizes, header, end, problem
    ):
        # The malformed input is synthetic.
        path = write_files(
            tmp_path, {"large.csv": f"{header}\n" + 'x,1,"y\nz"\n' * 2_000 + end}
        )
        expected_errors = (PySparkException, UnclosedQuoteError)
        with settings(spark, sizes), pytest.raises(expected_errors, match=problem):
            read_csv(spark, path, StructType.fromDDL(SCHEMA)).collect()

    def test_field_larger_than_split_is_read_intact(self, spark, tmp_path):
        embedded_csv = 'id,note\r\n7,"looks like a record"\n\n' * 400
        escaped = embedded_csv.replace('"', '""')
        text = (
            f'\ufeff\nid,note\r\n05,"{escaped}"\r\n\r\n,""\n5" x,"a\nb",surplus\r\n  \n'
        )
        path = write_files(tmp_path, {"one.csv": text}) + "/one.csv"
        assert to_multiset(
            scan_large_file(spark, path, task_bytes=1_000)
        ) == to_multiset(
            [("05", embedded_csv), (None, ""), ('5" x', "a\nb"), ("  ", None)]
        )

    def test_splits_concatenate_to_original_content(self, spark, tmp_path):
        body = 'é,"x\r\n""y"""\r\n\n3" disk,z\n' * 600
        files = {
            "a.csv": body,
            "b.csv": f"\ufeff{body}",
            "_c.csv": f"\ufeff{body}end",
            "d.csv": "",
        }
        with settings(spark, TINY_PARTITIONS):
            splits = read_splits(
                spark, FileSet(spark, write_files(tmp_path, files), ".csv")
            )
        splits = splits.orderBy("piece").collect()
        assert len(splits) > 12
        assert {
            name: "".join(s.content for s in splits if s.path == name) for name in files
        } == files


def test_json_lines_preserve_values_and_write_timestamps_in_utc(
    spark, awkward, tmp_path
):
    assert to_multiset(write_json(awkward, str(tmp_path))) == to_multiset(ROWS)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        write_json(
            create_summary_df(spark, [(utc(2018, 1, 2),)], "at TIMESTAMP"),
            str(tmp_path),
        )
    json_text = "".join(file.read_text() for file in tmp_path.glob("part-*"))
    assert json.loads(json_text) == {"at": "2018-01-02T00:00:00.000000+00:00"}


def test_write_table_overwrites_all_partitions_and_uses_snappy(spark, tmp_path):
    schema = "month STRING, x INT"
    rows = [("2018-02", 2), (None, 3)]
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_table(
            create_summary_df(spark, [("2018-01", 1)], schema), str(tmp_path), "month"
        )
        stored_df = write_table(
            create_summary_df(spark, rows, schema), str(tmp_path), "month"
        )
    assert to_multiset(stored_df) == to_multiset(rows)
    (file,) = tmp_path.glob("month=2018-02/part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


class TestGeoJson:
    def test_features_preserve_coordinates(self, spark, tmp_path):
        files = {
            "the states.json": boundaries(),
            "cut.json": boundaries()[:-9],
            "other.json": "{}",
        }
        features_df = geojson.read_features(spark, write_files(tmp_path, files))
        summary_rows = collect_rows(geojson.describe_features(features_df))
        assert [row[:-1] for row in summary_rows] == [
            ("the states.json", 1, "BB", "São BB", "Polygon", 10, 0, 10, 0, 10),
            ("the states.json", 2, "AA", "São AA", "MultiPolygon", 10, -5, 12, -5, 12),
        ]
        assert [json.loads(row[-1]) for row in summary_rows] == [
            feature["geometry"]["coordinates"]
            for feature in json.loads(boundaries())["features"]
        ]

    def test_only_feature_collections_produce_rows(self, spark):
        contents = [
            "\ufeff" + boundaries(),
            boundaries().replace("Collection", ""),
            "",
            "[]",
        ]
        files_df = create_summary_df(
            spark, zip("abcd", contents), "file_name STRING, content STRING"
        )
        features_df = geojson.parse_features(files_df).select("file_name", "code")
        assert collect_rows(features_df) == [("a", "BB"), ("a", "AA")]


class TestListing:
    def test_lists_files_recursively(self, spark, tmp_path, address, monkeypatch):
        monkeypatch.setattr(listing, "PAGE_ENTRIES", 3)
        files = {
            "top.csv": "é",
            "a/empty": "",
            "a/b c/ç%20+.csv": "abc",
            "a/_SUCCESS": "",
        }
        root = write_files(tmp_path / "a root", files | {"a/.empty.crc": "x"})
        for name in files:
            os.utime(f"{root}/{name}", (0, 86_400.75))
        assert to_multiset(list_files(spark, address(root))) == to_multiset(
            (name, len(text.encode()), utc(1970, 1, 2)) for name, text in files.items()
        )

    def test_missing_root_returns_no_files(self, spark, tmp_path):
        assert collect_rows(list_files(spark, str(tmp_path / "missing"))) == []


class TestObjectStore:
    FILES = {
        "top.csv": "é",
        "a/empty": "",
        "a/b c/ç%20+.csv": "abc",
        "_in/.late.gz": "late",
    }

    @pytest.fixture
    def bucket(self, spark, tmp_path, monkeypatch):
        """Mock an S3 bucket with a local directory. The endpoint and credentials are fake."""
        bucket_name = f"b{uuid.uuid4().hex}"
        base_dir = str(tmp_path)
        write_files(tmp_path / bucket_name / "in", self.FILES)
        overrides = {
            "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
            f"fs.viewfs.mounttable.{bucket_name}.link./in": (
                tmp_path / bucket_name / "in"
            ).as_uri(),
            "fs.s3a.endpoint": "store.invalid",
            "fs.s3a.access.key": "anyone",
            f"fs.s3a.bucket.{bucket_name}.access.key": "owner",
            f"fs.s3a.bucket.{bucket_name}.secret.key": "made-up",
        }

        def make_fake_s3_filesystem(endpoint_override, access_key, secret_key, **_):
            if (endpoint_override, access_key, secret_key) != (
                "store.invalid",
                "owner",
                "made-up",
            ):
                raise OSError("Access denied")
            return fs.SubTreeFileSystem(base_dir, fs.LocalFileSystem())

        monkeypatch.setattr(fs, "S3FileSystem", make_fake_s3_filesystem)
        conf = spark._jsc.hadoopConfiguration()
        original_values = {key: conf.get(key) for key in overrides}
        for key, value in overrides.items():
            conf.set(key, value)
        yield bucket_name
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)

    def assert_whole(self, spark, bucket):
        files = FileSet(spark, f"s3a://{bucket}/in")
        assert to_multiset(files.read().select("path", "content")) == to_multiset(
            self.FILES.items()
        )
        return files.listing

    def test_executors_list_and_copy_with_hadoop_credentials(
        self, spark, bucket, tmp_path, monkeypatch
    ):
        for name in ("_stored_files", "run_each"):
            monkeypatch.setattr(
                listing, name, lambda *_: pytest.fail("Not left to the tasks")
            )
        local_listing_df = list_files(spark, str(tmp_path / bucket / "in"))
        assert to_multiset(self.assert_whole(spark, bucket)) == to_multiset(
            local_listing_df
        )

    def test_reads_all_files_when_executors_are_denied_access(
        self, spark, bucket, caplog
    ):
        spark._jsc.hadoopConfiguration().unset(f"fs.s3a.bucket.{bucket}.access.key")
        self.assert_whole(spark, bucket)
        assert "Access denied" in caplog.text


class TestDeliveries:
    @pytest.fixture
    def root(self, tmp_path):
        files = {
            "order_reviews/a.csv": '\ufeff Score ,other,ID\r\n5,x," a\r\n""b"""\r\n\r\n4.5,,""\r\n',
            "order_reviews/b.csv": "id,note\nshort\nlong,c:\\,surplus",
            "order_reviews/clash.csv": "Id,id\n1,2\n",
            "order_reviews/readme.txt": "id\nnot a delivery\n",
            "sellers/empty.csv": "",
        }
        return write_files(tmp_path / "deliveries", files)

    def test_each_file_is_parsed_with_its_own_header(
        self, spark, root, tmp_path, caplog
    ):
        schema = StructType.fromDDL("id STRING, score INT, note STRING")
        rejects_path = tmp_path / "no"
        assert to_multiset(
            scan_folder(spark, f"{root}/order_reviews", schema, str(rejects_path))
        ) == to_multiset(
            [
                ("a.csv", ' a\r\n"b"', 5, None, False),
                ("a.csv", None, None, None, False),
                ("b.csv", "short", None, None, True),
                ("b.csv", "long", None, "c:\\", True),
            ]
        )
        assert collect_rows(spark.read.json(str(rejects_path))) == [
            ("clash.csv", ["Id", "id"])
        ]
        assert "Rejected 1 files" in caplog.text

    def test_readers_include_hidden_files_and_special_character_names(
        self, spark, tmp_path, address
    ):
        names = ["a", "_late", ".b", "_in/c %20+"]
        if address(tmp_path).startswith("file:"):
            names.append("at 10:30")
        files = {
            f"sellers/{name}.csv": "seller_id\ns\n"
            for name in [*names, "_temporary/0/part"]
        }
        files |= {f"states/{name}.geojson": boundaries() for name in names}
        files |= {"sellers/_SUCCESS": "", "states/_RUN": "{}"}
        directory = write_files(tmp_path / "odd", files)
        root = address(directory)
        expected = sorted(name.rpartition("/")[2] for name in names)

        def get_file_stems(df):
            return sorted(name.rpartition(".")[0] for (name, *_) in collect_rows(df))

        records_df = scan_folder(
            spark, f"{root}/sellers", SELLERS.schema, str(tmp_path / "rejects")
        )
        assert get_file_stems(records_df) == expected
        assert (
            get_file_stems(file_manifest(spark, read_csv_source(spark, root)))
            == expected
        )
        features_df = geojson.read_features(spark, f"{root}/states")
        assert get_file_stems(features_df.filter("position = 1")) == expected
        expected_status = ("sellers", "loaded", len(names), len(names))
        assert expected_status in collect_rows(expected_tables_status(spark, root))

    def test_missing_tables_are_skipped(self, spark, root, caplog):
        status = {
            table: rest
            for table, *rest in collect_rows(expected_tables_status(spark, root))
        }
        assert status.pop("order_reviews") == ["loaded", 3, 5]
        assert status.pop("sellers") == ["loaded", 1, 0]
        assert list(status.values()) == [["skipped", 0, 0]] * 7
        assert "Skipping orders" in caplog.text

    def test_manifest_includes_empty_files(self, spark, root, tmp_path):
        manifest_df = file_manifest(
            spark, read_csv_source(spark, root), path=str(tmp_path / "list")
        )
        row_counts = dict(collect_rows(manifest_df.select("filename", "row_count")))
        assert row_counts == {"a.csv": 2, "b.csv": 2, "clash.csv": 1, "empty.csv": 0}

    def test_splitting_large_file_does_not_change_results(self, spark, root, tmp_path):
        rows = [(f"r{n}", n, f'line\n"{n}"') for n in range(2_500)]
        with open(f"{root}/sellers/a large one.csv", "w", newline="") as file:
            csv.writer(file).writerows([("ID", "score", "note"), *rows])
        schema = StructType.fromDDL("id STRING, score INT, note STRING")
        rejects_path = tmp_path / "no"

        with settings(spark, TINY_PARTITIONS):
            source = read_csv_source(spark, root)
            records_df = scan_folder(
                spark, f"{root}/sellers", schema, str(rejects_path)
            )

        assert source["source_files"].filter("size_bytes > 4096").count() >= 5
        assert to_multiset(records_df) == to_multiset(
            ("a large one.csv", *row, False) for row in rows
        )
        manifest = to_multiset(file_manifest(spark, source).drop("loaded_at"))
        assert manifest["a large one.csv", os.path.getsize(file.name), len(rows)] == 1
        assert (
            clean_column_names(spark, source)
            .filter("file_name LIKE 'a large%'")
            .count()
            == 3
        )
