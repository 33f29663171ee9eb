"""Declarative source profiles.

A profile says, for one publisher: which typed table holds its converted
rows, which column carries the event date and in which pattern, which
years are staged, how organized columns map onto the conformed incident
schema, and which street rule parses its address text.  No operator names
a city; the four cities below are presets.

Raw export layouts are listed here too: the header names of each layout in
file order, with the types the converted columns are declared with.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.labels import AGE_SENTINEL, boolean_text
from blotter.functions.streets import (fill_missing, street_by_anchor,
                                       street_by_position,
                                       street_strip_markers)

# The conformed incident schema, in column order.
CONFORMED_COLUMNS = ("id", "timestamp", "city", "street", "type",
                     "description", "status", "area", "victim_age")
CONFORMED_DDL = ("id string, timestamp timestamp_ntz, city string, street string, "
                 "type string, description string, status string, area string, "
                 "victim_age int")
# Columns that conformed rows can carry besides, each as the raw row has it.
EXTRA_COLUMNS = {"location": "string", "latitude": "float", "longitude": "float", "domestic": "boolean",
                 "weapon": "string", "victim_sex": "string", "victim_descent": "string"}
STAGED_COLUMNS = ("id", "time_stamp", "city", "street", "type", "description",
                  "status", "area", "victim_age")

# Column that names the converted export a typed row came from.  It is
# lineage, not content: exact-repeat removal ignores it.
LINEAGE_COLUMN = "source_file"


@dataclass(frozen=True)
class SourceProfile:
    """Everything blotter needs to know about one publisher."""

    key: str                       # storage key, e.g. "los_angeles"
    city: str                      # display name, e.g. "Los Angeles"
    table: str                     # typed table of converted rows
    date_column: str               # column holding the event date text
    date_pattern: str              # Spark datetime pattern of that text
    staged_years: tuple[int, int] | None = None   # inclusive range staged
    mapping: Mapping[str, Callable[[], Column]] | None = None
    id_column: str | None = None   # raw report id column
    extra: Mapping[str, str] = field(default_factory=dict)  # extra conformed columns by raw column
    layouts: tuple[str, ...] = field(default_factory=tuple)

    def event_time(self) -> Column:
        return dates.parse_event_time(F.col(self.date_column), self.date_pattern)

    def conformable(self) -> bool:
        return self.mapping is not None


def _chicago_mapping() -> dict[str, Callable[[], Column]]:
    return {
        "id": lambda: F.col("case_number"),
        "street": lambda: street_by_position(fill_missing(F.col("block"))),
        "type": lambda: F.col("primary_type"),
        "description": lambda: F.col("description"),
        "status": lambda: boolean_text(F.col("arrest")),
        "area": lambda: F.col("beat"),
        "victim_age": lambda: F.lit(AGE_SENTINEL).cast("int"),
    }


def _los_angeles_mapping() -> dict[str, Callable[[], Column]]:
    return {
        "id": lambda: F.col("dr_no").cast("string"),
        "street": lambda: street_by_anchor(fill_missing(F.col("location"))),
        "type": lambda: F.col("crm_cd_desc"),
        "description": lambda: F.col("crm_cd_desc"),
        "status": lambda: F.col("status_desc"),
        "area": lambda: F.col("rpt_dist_no").cast("string"),
        "victim_age": lambda: F.col("vict_age").cast("int"),
    }


def _austin_mapping() -> dict[str, Callable[[], Column]]:
    return {
        "id": lambda: F.col("go_primary_key").cast("string"),
        "street": lambda: street_strip_markers(fill_missing(F.col("go_location"))),
        "type": lambda: F.col("highest_nibrs_ucr_offense_description"),
        "description": lambda: F.col("go_highest_offense_desc"),
        "status": lambda: F.col("clearance_status"),
        "area": lambda: F.col("go_district"),
        "victim_age": lambda: F.lit(AGE_SENTINEL).cast("int"),
    }


CHICAGO = SourceProfile(
    key="chicago", city="Chicago", table="chicago_reports",
    date_column="date", date_pattern=dates.CHICAGO_DATE_PATTERN,
    staged_years=(2001, 2021), mapping=_chicago_mapping(), id_column="id",
    layouts=("chicago_18", "chicago_19", "chicago_22"),
    extra={"location": "location_description", "latitude": "latitude", "longitude": "longitude", "domestic": "domestic"})

LOS_ANGELES = SourceProfile(
    key="los_angeles", city="Los Angeles", table="la_reports",
    date_column="date_occ", date_pattern=dates.LOS_ANGELES_DATE_PATTERN,
    staged_years=(2010, 2021), mapping=_los_angeles_mapping(), id_column="dr_no",
    layouts=("los_angeles_28",),
    extra={"location": "premis_desc", "latitude": "lat", "longitude": "lon", "weapon": "weapon_desc",
           "victim_sex": "vict_sex", "victim_descent": "vict_descent"})

AUSTIN = SourceProfile(
    key="austin", city="Austin", table="austin_reports",
    date_column="go_report_date", date_pattern=dates.AUSTIN_DATE_PATTERN,
    staged_years=(2015, 2018), mapping=_austin_mapping(), id_column="go_primary_key",
    layouts=("austin_13",))

# San Francisco has no conformed mapping: it is organized but never conformed.
SAN_FRANCISCO = SourceProfile(
    key="san_francisco", city="San Francisco", table="sf_reports",
    date_column="date", date_pattern=dates.SAN_FRANCISCO_DATE_PATTERN,
    staged_years=None, mapping=None, id_column="pdid",
    layouts=("san_francisco_35",))

ALL_SOURCES = (CHICAGO, LOS_ANGELES, AUSTIN, SAN_FRANCISCO)
CONFORMED_SOURCES = (CHICAGO, LOS_ANGELES, AUSTIN)
BY_KEY = {p.key: p for p in ALL_SOURCES}
BY_CITY = {p.city: p for p in ALL_SOURCES}


def profile(name: str) -> SourceProfile:
    """Look a profile up by key (``los_angeles``) or display name."""
    if name in BY_KEY:
        return BY_KEY[name]
    if name in BY_CITY:
        return BY_CITY[name]
    raise KeyError(f"unknown source {name!r}; known: {sorted(BY_KEY)}")


# ---------------------------------------------------------------------------
# Raw export layouts: header names in file order with declared Spark types.
# Identifiers wider than 32 bits (ID, DR_NO, GO Primary Key, PdId) are
# declared bigint so no real key overflows to NULL.

LAYOUTS: dict[str, tuple[tuple[str, str], ...]] = {
    "chicago_18": (
        ("Case Number", "string"), ("Date", "string"), ("Block", "string"),
        ("IUCR", "string"), ("Primary Type", "string"), ("Description", "string"),
        ("Location Description", "string"), ("Arrest", "boolean"),
        ("Domestic", "boolean"), ("Beat", "string"), ("Ward", "int"),
        ("FBI Code", "string"), ("X Coordinate", "float"), ("Y Coordinate", "float"),
        ("Year", "int"), ("Latitude", "float"), ("Longitude", "float"),
        ("Location", "string"),
    ),
    "chicago_19": (
        ("ID", "bigint"), ("Case Number", "string"), ("Date", "string"),
        ("Block", "string"), ("IUCR", "string"), ("Primary Type", "string"),
        ("Description", "string"), ("Location Description", "string"),
        ("Arrest", "boolean"), ("Domestic", "boolean"), ("Beat", "string"),
        ("Ward", "int"), ("FBI Code", "string"), ("X Coordinate", "float"),
        ("Y Coordinate", "float"), ("Year", "int"), ("Latitude", "float"),
        ("Longitude", "float"), ("Location", "string"),
    ),
    "chicago_22": (
        ("ID", "bigint"), ("Case Number", "string"), ("Date", "string"),
        ("Block", "string"), ("IUCR", "string"), ("Primary Type", "string"),
        ("Description", "string"), ("Location Description", "string"),
        ("Arrest", "boolean"), ("Domestic", "boolean"), ("Beat", "string"),
        ("District", "string"), ("Ward", "int"), ("Community Area", "int"),
        ("FBI Code", "string"), ("X Coordinate", "float"), ("Y Coordinate", "float"),
        ("Year", "int"), ("Updated On", "timestamp_ntz"), ("Latitude", "float"),
        ("Longitude", "float"), ("Location", "string"),
    ),
    "los_angeles_28": (
        ("DR_NO", "bigint"), ("Date Rptd", "string"), ("DATE OCC", "string"),
        ("TIME OCC", "int"), ("AREA ", "int"), ("AREA NAME", "string"),
        ("Rpt Dist No", "int"), ("Part 1-2", "int"), ("Crm Cd", "int"),
        ("Crm Cd Desc", "string"), ("Mocodes", "string"), ("Vict Age", "int"),
        ("Vict Sex", "string"), ("Vict Descent", "string"), ("Premis Cd", "int"),
        ("Premis Desc", "string"), ("Weapon Used Cd", "int"),
        ("Weapon Desc", "string"), ("Status", "string"), ("Status Desc", "string"),
        ("Crm Cd 1", "int"), ("Crm Cd 2", "int"), ("Crm Cd 3", "int"),
        ("Crm Cd 4", "int"), ("LOCATION", "string"), ("Cross Street", "string"),
        ("LAT", "float"), ("LON", "float"),
    ),
    "austin_13": (
        ("GO Primary Key", "bigint"), ("Council District", "int"),
        ("GO Highest Offense Desc", "string"),
        ("Highest NIBRS/UCR Offense Description", "string"),
        ("GO Report Date", "string"), ("GO Location", "string"),
        ("Clearance Status", "string"), ("Clearance Date", "string"),
        ("GO District", "string"), ("GO Location Zip", "int"),
        ("GO Census Tract", "float"), ("GO X Coordinate", "int"),
        ("GO Y Coordinate", "int"),
    ),
    "san_francisco_35": (
        ("PdId", "bigint"), ("IncidntNum", "int"), ("Incident Code", "int"),
        ("Category", "string"), ("Descript", "string"), ("DayOfWeek", "string"),
        ("Date", "string"), ("Time", "string"), ("PdDistrict", "string"),
        ("Resolution", "string"), ("Address", "string"), ("X", "float"),
        ("Y", "float"), ("location", "string"),
        ("SF Find Neighborhoods 2 2", "float"),
        ("Current Police Districts 2 2", "float"),
        ("Current Supervisor Districts 2 2", "float"),
        ("Analysis Neighborhoods 2 2", "float"),
        ("DELETE - Fire Prevention Districts 2 2", "float"),
        ("DELETE - Police Districts 2 2", "float"),
        ("DELETE - Supervisor Districts 2 2", "float"),
        ("DELETE - Zip Codes 2 2", "float"),
        ("DELETE - Neighborhoods 2 2", "float"),
        ("DELETE - 2017 Fix It Zones 2 2", "float"),
        ("Civic Center Harm Reduction Project Boundary 2 2", "float"),
        ("Fix It Zones as of 2017-11-06  2 2", "float"),
        ("DELETE - HSOC Zones 2 2", "float"),
        ("Fix It Zones as of 2018-02-07 2 2", "float"),
        ("CBD, BID and GBD Boundaries as of 2017 2 2", "float"),
        ("Areas of Vulnerability, 2016 2 2", "float"),
        ("Central Market/Tenderloin Boundary 2 2", "float"),
        ("Central Market/Tenderloin Boundary Polygon - Updated 2 2", "float"),
        ("HSOC Zones as of 2018-06-05 2 2", "float"),
        ("OWED Public Spaces 2 2", "float"),
        ("Neighborhoods 2", "float"),
    ),
}


def layout_key(name: str) -> str:
    """How a header name is compared with a layout: trimmed, lower-cased."""
    return name.strip().lower()


def typed_column_name(name: str) -> str:
    """Column name of a header in the typed tables: lower-cased, each run of
    characters other than letters and digits made one ``_``, none at the
    ends (``AREA `` gives ``area``)."""
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def project_column_name(name: str) -> str:
    """The project's own header normalization: lower-case and turn each
    space into ``_``, nothing more (``AREA `` gives ``area_``)."""
    return name.lower().replace(" ", "_")
