"""Every value of the main query, and what the loaders say that they loaded."""

from conftest import duck, same_rows
from flightlake.layouts import AIRCRAFT_TYPE_FIELDS, ENGINE_INFO_FIELDS
from flightlake.plans import common, loading, streams, timeseries


def test_all_columns_of_the_main_query(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _, channels = duck(folder, "SELECT code, name FROM channel_dictionary ORDER BY ordinal")
    assert {"LP1175", "LP1177"} & {code for code, _ in channels}  # on both sides of the number that is left out
    named = ", ".join(f'f."{code}" AS "{name}"' for code, name in channels)
    columns, expected = duck(folder, common.with_ctes(
        common.AIRCRAFT_TYPES_CTE, common.ENGINE_RECORDS_CTE, common.CONFIGURATIONS_CTE,
        body=f"SELECT c.*, {named}, {common.N1_SQL} AS N1 FROM recorder_frames f JOIN configurations c "
             "ON f.ADI_FLIGHT_RECORD_NUMBER = c.adi_flight_record_number"))
    found = timeseries.engine_timeseries(spark, folder)
    assert found.columns == columns and same_rows(found.collect(), expected)


def test_loaded_tables_are_described(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {(r.table_name, r.position): (r.col_name, r.data_type) for r in loading.describe_loaded_tables(spark, folder).collect()}
    frames = common.frames(spark, folder)
    expected = {("engine_timeseries", i): column for i, column in enumerate(frames.dtypes, 1)}
    expected |= {("engine_information", i): (c, "string") for i, c in enumerate(ENGINE_INFO_FIELDS, 1)}
    expected |= {("aircrafttype", i): (c, "int" if i in (2, 7) else "string") for i, c in enumerate(AIRCRAFT_TYPE_FIELDS, 1)}
    assert found == expected


def test_streamed_frames_are_all_in_the_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored, frames = streams.recorder_frames_incremental_load(spark, folder), common.frames(spark, folder)
    assert stored.exceptAll(frames).count() == 0 and frames.exceptAll(stored).count() == 0


def test_inferred_table_holds_the_delivered_numbers(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = loading.load_legacy_frames_inferred(spark, folder)
    _, expected = duck(folder, r"SELECT count(*) FROM legacy_frame_lines WHERE regexp_matches(line, '^[0-9.]+,')")
    offsets = [r[0] for r in rows.select(rows.columns[0]).collect()]
    assert sum(str(o).replace(".", "").isdigit() for o in offsets) == expected[0][0]
