"""Record layouts, the recorder column layout and the N1 routing table.

Layouts are parameters: a new recorder export or feed format is a new value
here, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Pipe-delimited aircraft-type files: field order of one line.
AIRCRAFT_TYPE_FIELDS = (
    "AIRCRFT_TYP_CD",
    "NO_OF_ENGS",
    "VLD_ARFRMR_NM",
    "SRC_ARFRMR_NM",
    "ARFRMR_VLDTN_DT",
    "LGCL_DEL_IND",
    "JOB_CONTROL_ID",
)
AIRCRAFT_TYPE_INT_FIELDS = ("NO_OF_ENGS", "JOB_CONTROL_ID")

# KEY=value flight/engine record lines: the 13 keys, in delivery order.
ENGINE_INFO_FIELDS = (
    "FFD_ID",
    "AIRCRAFT_TYPE",
    "CUSTOMER_ICAO_CODE",
    "TAIL_NUMBER",
    "ADI_FLIGHT_RECORD_NUMBER",
    "EXPORT_CONFIG_VERSION",
    "FLIGHT_NUMBER",
    "FLIGHT_DATE_EXACT",
    "DECODE_GENERATION_DATE",
    "AIRPORT_DEPART",
    "AIRPORT_DESTINATION",
    "ENGINE_POSITION",
    "FILE_TYPE",
)

# Legacy KEY=value flight lines: the 10 fields, in delivery order.
LEGACY_FLIGHT_FIELDS = (
    "CUSTOMER_CODE",
    "TAIL_NUMBER",
    "FLIGHT_RECORD_NUMBER",
    "EXPORT_CONFIG_VERSION",
    "FLIGHT_NUMBER",
    "FLIGHT_DATE_EXACT",
    "DECODE_GENERATION_TIME",
    "AIRPORT_DEPART",
    "AIRPORT_ARRIVAL",
    "FILE_TYPE",
)
LEGACY_FLIGHT_INT_FIELDS = ("FLIGHT_RECORD_NUMBER", "EXPORT_CONFIG_VERSION")

# Legacy frame CSV: offset then eleven channels; the legacy text table
# declares the offset and LP0..LP4 as bare DECIMAL (precision 10, scale 0)
# and LP5..LP10 as INT.
LEGACY_FRAME_DECIMAL = T.DecimalType(10, 0)
LEGACY_FRAME_COLUMNS = (
    ("OFFSET", LEGACY_FRAME_DECIMAL),
    *((f"LP{i}", LEGACY_FRAME_DECIMAL) for i in range(0, 5)),
    *((f"LP{i}", T.IntegerType()) for i in range(5, 11)),
)

FLIGHT_KEY = "ADI_FLIGHT_RECORD_NUMBER"
OFFSET = "FRAME_OFFSET"

# Engine-configuration columns the main query adds before the channels.
CONFIG_COLUMNS = ("ffd_id", "adi_flight_record_number", "engine_pos", "engine_pos_count")
ENGINE_KEY = ("adi_flight_record_number", "ffd_id", "engine_pos", "engine_pos_count")
N1 = "N1"
RESERVED_NAMES = (*CONFIG_COLUMNS, N1)

# Fan-speed (N1) channel chosen by (engine position, engine count).  Each
# recorder channel belongs to a physical station; any pair not listed gives
# no N1.  These twelve cells are the routing of the recorder export.
N1_ROUTES = {
    (1, 2): "LP15",
    (1, 3): "LP15",
    (1, 4): "LP27",
    (2, 2): "LP16",
    (2, 3): "LP53",
    (2, 4): "LP15",
    (2, 5): "LP15",
    (3, 3): "LP16",
    (3, 4): "LP16",
    (3, 5): "LP16",
    (4, 4): "LP100",
    (5, 4): "LP100",
}


def recorder_channel_names(last_lp: int = 1227, missing: tuple[int, ...] = (1176,),
                           status: tuple[str, ...] = ("UP113", "UP114")) -> list[str]:
    """Recorder columns after the flight key, in export order.

    The export numbers its LP channels from 0 to ``last_lp`` but skips the
    numbers in ``missing`` (LP1176 does not exist), then appends the status
    columns.  Building the names with a plain range would shift every column
    after the gap, which is why the gap is explicit.
    """
    lps = [f"LP{i}" for i in range(last_lp + 1) if i not in missing]
    return [OFFSET, *lps, *status]


@dataclass(frozen=True)
class RecorderLayout:
    """Names and types of the wide recorder frame table, in order.

    The channel types come from the deployment (a registered table's schema
    or the delivered files' schema); the names must follow the export's
    numbering rule.
    """

    schema: T.StructType

    @classmethod
    def from_schema(cls, schema: T.StructType, check_names: bool = True) -> "RecorderLayout":
        layout = cls(T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields]))
        if check_names:
            expected = [FLIGHT_KEY, *recorder_channel_names()]
            got = layout.names
            if [n.upper() for n in got] != [n.upper() for n in expected]:
                diff = _first_difference(got, expected)
                raise ValueError(f"recorder layout does not follow the export numbering: {diff}")
        return layout

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, name: str) -> T.DataType:
        for f in self.schema.fields:
            if f.name.upper() == name.upper():
                return f.dataType
        raise KeyError(name)

    def check(self, schema: T.StructType) -> None:
        """Refuse a schema that differs from the layout in name, order or type."""
        got = [(f.name.upper(), f.dataType.simpleString()) for f in schema.fields]
        want = [(f.name.upper(), f.dataType.simpleString()) for f in self.schema.fields]
        if got != want:
            raise ValueError(f"columns differ from the recorder layout: {_first_difference(got, want)}")


def _first_difference(got, want) -> str:
    for i, (g, w) in enumerate(zip(got, want)):
        if g != w:
            return f"position {i + 1}: got {g!r}, expected {w!r}"
    return f"got {len(got)} columns, expected {len(want)}"
