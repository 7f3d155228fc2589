"""End-to-end tests of CSV import, lookups and views on a dataset small enough to verify by hand."""

import datetime as dt
import gzip

import pytest

from floatframe.archive import Archive
from floatframe.functions.regions import RegionBox
from floatframe.operators.locate import locate_readings
from floatframe.sources.text_exports import write_csv
from tests.building import day, make_dataframe, report, collect_sorted_rows

FILES = {
    "floats": """float_id,platform_number,cycle_number,latitude,longitude,measurement_date,status
A,P1,1,0,150,2023-03-01 00:00:00,active
A,P1,2,2,152,2023-03-11 00:00:00,active
B,P2,1,10,-40,2023-03-05 00:00:00,inactive
C,P3,1,-10,25,2023-03-31 12:00:00,
D,P4,1,19,178,2023-02-20 00:00:00,active
D,P4,2,20,-179,2023-03-02 00:00:00,lost
,P5,1,0,0,2023-03-01 00:00:00,active
E,P6,1,91,0,2023-03-01 00:00:00,active
F,P7,1,0,181,2023-03-01 00:00:00,active
G,P8,1,,0,2023-03-01 00:00:00,active
H,P9,1,0,0,not-a-date,active
""",
    "temperature": """float_id,measurement_date,depth_meters,temperature_celsius,quality_flag,pressure_dbar
A,2023-03-01 00:00:00,0,28.0,1,0
A,2023-03-11 00:00:00,0,28.5,1,0
A,2023-03-11 00:00:00,500,9.0,4,503
B,2023-03-05 00:00:00,0,25.0,,
C,2023-03-31 12:00:00,0,26.0,1,0
,2023-03-01 00:00:00,0,20.0,1,0
A,,0,20.0,1,0
""",
    "salinity": """salinity_psu,float_id,depth_meters,measurement_date
35.0,A,0,2023-03-11 00:00:00
34.5,A,500,2023-03-11 00:00:00
35.25,D,0,2023-02-25 00:00:00
""",
    "oxygen": "\ufefffloat_id,measurement_date,oxygen_mg_per_l\r\nA,2023-03-01 00:00:00,8.0\r\n",
}
POSITION_HEADER = "float_id,latitude,longitude,measurement_date\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("archive")
    for data_type, text in FILES.items():
        (data_dir / f"{data_type}.csv").write_bytes(text.encode())
    new_archive = Archive.open(spark, str(data_dir / "store"))
    new_archive.import_csv(
        {data_type: str(data_dir / f"{data_type}.csv") for data_type in FILES},
        tag_regions=True,
    )
    return Archive.open(spark, str(data_dir / "store"))


def test_import_log_counts_lines_read_and_rows_imported(archive):
    assert collect_sorted_rows(
        archive.store.table("import_log"),
        "data_type",
        "outcome",
        "lines_read",
        "rows_imported",
    ) == [
        ("floats", "imported", 11, 6),
        ("oxygen", "imported", 1, 1),
        ("salinity", "imported", 3, 3),
        ("temperature", "imported", 7, 5),
    ]


def test_missing_columns_get_defaults_but_empty_fields_stay_null(archive):
    assert collect_sorted_rows(
        archive.readings("oxygen"), "depth_meters", "quality_flag"
    ) == [(0.0, 1)]
    assert collect_sorted_rows(
        archive.readings("temperature", float_id="B"), "quality_flag"
    ) == [(None,)]
    assert collect_sorted_rows(
        archive.reports(region="Indian Ocean"), "float_id", "status"
    ) == [("C", None)]


def test_loaded_positions_get_ids_and_audit_timestamps(archive):
    rows = collect_sorted_rows(
        archive.store.positions(), "id", "float_id", "created_at", "updated_at"
    )
    assert [row[:2] for row in rows] == list(enumerate("AABCDD", start=1))
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    assert all(
        created == updated and abs(now - created) < dt.timedelta(hours=1)
        for *_, created, updated in rows
    )


def test_float_statistics(archive):
    assert collect_sorted_rows(archive.statistics("floats")) == [
        ("Atlantic Ocean", 2, 0, 1),
        ("Indian Ocean", 1, 0, 0),
        ("Pacific Ocean", 3, 3, 0),
    ]
    assert collect_sorted_rows(archive.statistics("floats", "Arctic Ocean")) == [
        ("Arctic Ocean", 0, 0, 0)
    ]


def test_parameter_statistics_for_one_region(archive):
    stats_df = archive.statistics("salinity", "Pacific Ocean")
    assert collect_sorted_rows(
        stats_df, "readings", "floats", "min_value", "max_value"
    ) == [(3, 2, 34.5, 35.25)]


def test_views_are_available_to_sql(archive):
    assert collect_sorted_rows(archive.sql("SELECT * FROM regional_summary")) == [
        ("Atlantic Ocean", 2, 0, 1, 15.0, -109.5),
        ("Indian Ocean", 1, 0, 0, -10.0, 25.0),
        ("Pacific Ocean", 2, 3, 0, 7.0, 160.0),
    ]
    latest_df = archive.sql(
        "SELECT float_id, day(latest_temp_date), day(latest_salinity_date) FROM latest_measurements"
    )
    assert collect_sorted_rows(latest_df) == [
        ("A", 11, 11),
        ("B", 5, None),
        ("C", 31, None),
        ("D", None, 25),
    ]
    recent_df = archive.sql(
        "SELECT float_id, count(*), count(measurement_date) FROM recent_data GROUP BY 1"
    )
    assert collect_sorted_rows(recent_df) == [
        ("A", 8, 8),
        ("B", 1, 1),
        ("C", 1, 1),
        ("D", 2, 0),
    ]


def test_pagination_covers_the_full_ordered_result(archive):
    columns = ("row_no", "float_id", "cycle_number")
    all_rows = collect_sorted_rows(
        archive.reports(region="", status="", limit=-1), *columns
    )
    assert collect_sorted_rows(archive.reports(limit=2, offset=1), *columns) == [
        (2, "A", 2),
        (3, "B", 1),
    ]
    pages = [
        archive.reports(limit=4),
        archive.reports(limit=0, offset=4),
        archive.reports(limit=-1, offset=4),
    ]
    assert [
        row for page in pages for row in collect_sorted_rows(page, *columns)
    ] == all_rows
    assert (
        collect_sorted_rows(archive.reports(limit=10**9, offset=5), *columns)
        == all_rows[5:]
    )


@pytest.mark.parametrize(
    ("limit", "values"), [(-1, [9, 9, 28.5, 28.5, 28, 28]), (3, [9, 9, 28.5]), (0, [])]
)
def test_region_filter_returns_each_reading_once_per_report(archive, limit, values):
    page = archive.readings("temperature", region="Pacific Ocean", limit=limit)
    assert collect_sorted_rows(page, "row_no", "temperature_celsius") == list(
        enumerate(values, start=1)
    )


def test_end_date_without_time_defaults_to_midnight(archive):
    assert archive.readings("temperature", end=dt.date(2023, 3, 31)).count() == 4
    assert (
        archive.readings("temperature", start="2023-03-31T14:00:00+02:00").count() == 1
    )


def test_reading_between_reports_joins_to_the_preceding_report(archive):
    located_df = locate_readings(
        archive.store.readings(),
        archive.store.positions(),
        ["cycle_number", "ocean_region"],
    )
    assert collect_sorted_rows(
        located_df.filter("float_id = 'D'"), "cycle_number", "ocean_region"
    ) == [(1, "Pacific Ocean")]


def test_unknown_data_types_are_rejected(archive):
    for func in (
        archive.readings,
        archive.statistics,
        lambda name: archive.import_csv({name: "anywhere"}),
    ):
        with pytest.raises(ValueError, match="nitrate"):
            func("nitrate")


def test_rejected_file_imports_no_rows_and_does_not_block_other_files(
    archive, tmp_path
):
    cloned_archive = Archive(archive.store.clone(str(tmp_path / "store")))
    valid_prefix = (
        "float_id,measurement_date,depth_meters,oxygen_mg_per_l\nA,2023-04-01,0,7\n"
    )
    for name, last_line in {
        "good": "",
        "gap": "A,2023-04-01,,7",
        "stranger": "Z,2023-04-01,0,7",
        "wide": ",,,,",
    }.items():
        (tmp_path / f"{name}.csv").write_text(valid_prefix + last_line)
    outcomes_df = cloned_archive.import_csv(
        {"oxygen": f"{tmp_path}/*.csv", "salinity": f"{tmp_path}/absent"}
    )
    assert collect_sorted_rows(outcomes_df, "outcome") == [
        ("imported",),
        ("malformed",),
        ("missing",),
        ("null_required",),
        ("unknown_float",),
    ]
    assert (
        archive.readings("oxygen").count(),
        cloned_archive.readings("oxygen").count(),
    ) == (1, 2)


def test_reimport_appends_rows_and_applies_custom_region_boxes(spark, tmp_path):
    path = tmp_path / "floats.csv.gz"
    path.write_bytes(
        gzip.compress(f"{POSITION_HEADER}007,5,-175,2023-01-01\n".encode())
    )
    new_archive = Archive.open(spark, str(tmp_path / "store"))
    new_archive.import_csv({"floats": str(path)})
    new_archive.import_csv(
        {"floats": str(path)},
        tag_regions=True,
        boxes=[RegionBox("Date Line", 0, 10, 170, -170)],
    )
    assert collect_sorted_rows(
        new_archive.reports(), "id", "float_id", "ocean_region"
    ) == [
        (1, "007", "Unknown"),
        (2, "007", "Date Line"),
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    (tmp_path / "floats.csv").write_text(
        "\n" + POSITION_HEADER + "".join(f"{n},0,0,2023-01-01\n" for n in range(1, 301))
    )
    new_archive = Archive.open(session, str(tmp_path / "store"))
    new_archive.import_csv({"floats": str(tmp_path / "floats.csv")})
    assert collect_sorted_rows(new_archive.store.positions(), "id", "float_id") == [
        (n, str(n)) for n in range(1, 301)
    ]


def test_nonexistent_and_empty_files_are_reported_as_missing(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    new_archive = Archive.open(spark, str(tmp_path / "store"))
    for name in ("absent.csv", "empty.csv"):
        assert collect_sorted_rows(
            new_archive.import_csv({"floats": str(tmp_path / name)}), "outcome"
        ) == [("missing",)]


def test_multiline_fields_parse_across_splits_and_unclosed_quotes_are_malformed(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic labels covering every line ending, including one label longer than an input split.
    labels = [
        "Indian\nOcean",
        'a\r\n"b",\rc\n',
        "\n" * 900,
        '"\n"',
        "plain",
        '\n",x\n',
    ] * 5
    rows = [
        report(str(i), day(0), ocean_region=label, status=label)
        for i, label in enumerate(labels)
    ]
    write_csv(
        make_dataframe(session, "argo_floats", rows).coalesce(1), str(tmp_path / "in")
    )
    header = POSITION_HEADER.replace("\n", ",ocean_region\n")
    (tmp_path / "in" / "inches.csv").write_text(
        f'{header}X,0,0,2023-01-01,5" deep\nY,0,0,2023-01-01,"a\nb"\n'
    )
    (tmp_path / "in" / "open.csv").write_text(
        f'{header}Z,0,0,2023-01-01,"never\nZ,0,0,2023-01-02,closed\n'
    )

    new_archive = Archive.open(session, str(tmp_path / "store"))
    outcomes_df = new_archive.import_csv({"floats": str(tmp_path / "in")})
    assert collect_sorted_rows(outcomes_df, "outcome", "rows_imported") == [
        ("imported", 2),
        ("imported", 30),
        ("malformed", 0),
    ]
    expected = [(row["float_id"], row["status"], row["status"]) for row in rows]
    expected += [("X", '5" deep', "active"), ("Y", "a\nb", "active")]
    assert collect_sorted_rows(
        new_archive.store.positions(), "float_id", "ocean_region", "status"
    ) == sorted(expected)
