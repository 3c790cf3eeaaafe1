"""The four kinds of input and how each names its place.

One description per input replaces four copies of the cleaning and indicator
logic: the operators take a ``Grain`` and work on its columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Grain:
    name: str                  # short name: global, country, state, city
    source: str                # raw input table
    reading: str               # raw temperature column that feeds the indicators
    required: tuple[str, ...]  # raw place columns that must not be NULL
    renames: dict = field(default_factory=dict)  # raw name -> silver name
    keys: tuple[str, ...] = ()  # silver place key columns, outermost first
    place: str | None = None   # silver column reported as "place" (state or city)
    bronze_table: str = ""
    silver_table: str = ""
    gold_table: str = ""

    @property
    def raw_country(self) -> str | None:
        return "Country" if "Country" in self.required else None

    @property
    def raw_place(self) -> str | None:
        for raw, silver in self.renames.items():
            if silver == self.place:
                return raw
        return None


GLOBAL = Grain(
    name="global", source="global_readings", reading="LandAverageTemperature", required=(),
    bronze_table="bronze_global_temperatures", silver_table="silver_global_temperatures",
)
COUNTRY = Grain(
    name="country", source="country_readings", reading="AverageTemperature", required=("Country",),
    renames={"Country": "country"}, keys=("country",),
    bronze_table="bronze_land_temperatures_country", silver_table="silver_land_temperatures_country",
    gold_table="gold_climate_country_indicators",
)
STATE = Grain(
    name="state", source="state_readings", reading="AverageTemperature", required=("State", "Country"),
    renames={"State": "state", "Country": "country"}, keys=("country", "state"), place="state",
    bronze_table="bronze_land_temperatures_state", silver_table="silver_land_temperatures_state",
    gold_table="gold_climate_state_indicators",
)
CITY = Grain(
    name="city", source="city_readings", reading="AverageTemperature", required=("City", "Country"),
    renames={"City": "city", "Country": "country", "Latitude": "latitude", "Longitude": "longitude"},
    keys=("country", "city"), place="city",
    bronze_table="bronze_land_temperatures_city", silver_table="silver_land_temperatures_city",
    gold_table="gold_climate_city_indicators",
)

GRAINS = (GLOBAL, COUNTRY, STATE, CITY)
BY_SOURCE = {g.source: g for g in GRAINS}
