"""Supplier profiles: the per-feed rules kept as data rather than code.

A :class:`Profile` names the columns of a long attribute feed, the regular
attribute names that become columns of the wide product table, and the
vocabularies and column mappings that bring a product into the target
catalogue schema. Every operator in the package takes its names and
vocabularies as arguments; the profile just bundles one feed's choices.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Header fields of a product, repeated on every feed line of that product.
VEHICLE_HEADER = ("make_text", "type_name", "type_name_full", "model_text", "model_type_text")

# The 19 regular attribute names of the vehicle feed, in column order.
VEHICLE_ATTRIBUTES = (
    "BodyColorText",
    "Ccm",
    "City",
    "Co2EmissionText",
    "ConditionTypeText",
    "ConsumptionRatingText",
    "ConsumptionTotalText",
    "Doors",
    "DriveTypeText",
    "FirstRegMonth",
    "FirstRegYear",
    "FuelTypeText",
    "Hp",
    "InteriorColorText",
    "Km",
    "Properties",
    "Seats",
    "TransmissionTypeText",
    "WarrantyMonths",
)

# German vehicle conditions and their target-catalogue terms (exact, case-sensitive).
VEHICLE_CONDITIONS = {
    "Neu": "New",
    "Occasion": "Used",
    "Oldtimer": "Restored",
    "Vorführmodell": "Original Condition",
}

# Source column -> target catalogue column.
VEHICLE_RENAMES = {
    "make_text": "make",
    "model_text": "model",
    "type_name": "model_variant",
    "City": "city",
    "FirstRegYear": "manufacture_year",
    "FirstRegMonth": "manufacture_month",
    "Km": "mileage",
    "Color": "color",
}

# Columns that the target catalogue does not carry.
VEHICLE_DROPS = (
    "id",
    "type_name_full",
    "model_type_text",
    "InteriorColorText",
    "Co2EmissionText",
    "Ccm",
    "Properties",
    "TransmissionTypeText",
    "ConsumptionRatingText",
    "FuelTypeText",
)

# Column order of the integrated (target catalogue) table.
VEHICLE_OUTPUT = (
    "make",
    "model",
    "model_variant",
    "city",
    "country",
    "color",
    "condition",
    "manufacture_year",
    "manufacture_month",
    "mileage",
    "price_on_request",
    "fuel_consumption_unit",
    "Seats",
    "Doors",
    "DriveTypeText",
    "WarrantyMonths",
    "ex_tracted_value_ConsumptionTotalText",
    "ex_tracted_unit_ConsumptionTotalText",
)


@dataclass(frozen=True)
class Profile:
    """One supplier feed's rules, as data."""

    key: str = "id"
    name: str = "attribute_name"
    value: str = "attribute_value"
    header: tuple[str, ...] = VEHICLE_HEADER
    attributes: tuple[str, ...] = VEHICLE_ATTRIBUTES
    # Text written for an attribute that a product lacks altogether.
    fill: str | None = "Null"
    # Manufacturer column, title-cased word by word.
    make_column: str = "make_text"
    # Colour: source column, marker to strip, output column.
    colour_column: str = "BodyColorText"
    colour_marker: str = " mét."
    colour_output: str = "Color"
    # Consumption: source column, unit needle, tag and default text.
    consumption_column: str = "ConsumptionTotalText"
    consumption_needle: str = "l/100km"
    consumption_tag: str = "l_km_consumption"
    consumption_default: str = "null"
    consumption_output: str = "fuel_consumption_unit"
    # Value/unit split prefix names for the consumption text.
    value_prefix: str = "ex_tracted_value_"
    unit_prefix: str = "ex_tracted_unit_"
    # Horsepower -> price-on-request flag.
    flag_source: str = "Hp"
    flag_output: str = "price_on_request"
    flag_limit: int = 0
    # City -> country lookup.
    city_column: str = "City"
    country_output: str = "country"
    match_threshold: int = 80
    # Condition recoding.
    condition_column: str = "ConditionTypeText"
    condition_output: str = "condition"
    conditions: dict = field(default_factory=lambda: dict(VEHICLE_CONDITIONS))
    # Quoted list of equipment items.
    equipment_column: str = "Properties"
    # Conformance to the target schema.
    renames: dict = field(default_factory=lambda: dict(VEHICLE_RENAMES))
    drops: tuple[str, ...] = VEHICLE_DROPS
    output: tuple[str, ...] = VEHICLE_OUTPUT


VEHICLE = Profile()
