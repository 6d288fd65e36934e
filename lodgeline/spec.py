"""Declarative description of the listings table.

Everything specific to listings lives here: which columns hold flags, lists,
free text, money and percentages, which column dates a row, which columns make
up the model table and how rule kinds map to severities.  The jobs and
operators read this spec instead of hard-coding column lists, so another
snapshot table can be handled by writing another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Severity of each rule kind when the rule set does not say otherwise:
# NonNegative blocks a load, Complete and ContainedIn only warn.
DEFAULT_RULE_LEVELS: dict[str, str] = {
    "Complete": "warning",
    "NonNegative": "error",
    "ContainedIn": "warning",
}


@dataclass(frozen=True)
class ListingsSpec:
    """Column roles of a listings snapshot table."""

    date_column: str = "last_scraped"
    partition_columns: tuple[str, ...] = ("year", "month", "day")
    key_columns: tuple[str, ...] = ("id", "scrape_id")

    # t/f text flags that become booleans.
    flag_columns: tuple[str, ...] = (
        "host_is_superhost",
        "host_has_profile_pic",
        "host_identity_verified",
        "is_location_exact",
        "has_availability",
        "requires_license",
        "instant_bookable",
        "is_business_travel_ready",
        "require_guest_profile_picture",
        "require_guest_phone_verification",
    )
    true_token: str = "t"
    false_token: str = "f"

    # Text whose exact value "none" means "no value".
    sentinel_columns: tuple[str, ...] = ("experiences_offered",)
    sentinel: str = "none"

    # ['a', 'b'] lists and {a,"b c"} lists.
    bracket_list_columns: tuple[str, ...] = ("host_verifications",)
    brace_list_columns: tuple[str, ...] = ("amenities", "jurisdiction_names")

    # Free text made single-line.
    text_columns: tuple[str, ...] = (
        "name",
        "summary",
        "space",
        "description",
        "neighborhood_overview",
        "notes",
        "transit",
        "access",
        "interaction",
        "house_rules",
        "host_about",
    )

    money_columns: tuple[str, ...] = (
        "price",
        "weekly_price",
        "monthly_price",
        "security_deposit",
        "cleaning_fee",
        "extra_people",
    )
    percent_columns: tuple[str, ...] = ("host_response_rate",)

    # Model table: the 27 columns in order.
    model_columns: tuple[str, ...] = (
        "id",
        "has_picture",
        "host_is_superhost",
        "host_listings_count",
        "host_has_profile_pic",
        "zipcode",
        "cancellation_policy",
        "property_type",
        "room_type",
        "accommodates",
        "bathrooms",
        "bedrooms",
        "beds",
        "bed_type",
        "price",
        "cleaning_fee",
        "minimum_nights",
        "maximum_nights",
        "availability_30",
        "availability_60",
        "availability_90",
        "availability_365",
        "review_scores_rating",
        "amenities",
        "year",
        "month",
        "day",
    )
    picture_column: str = "picture_url"
    zipcode_column: str = "zipcode"
    label_column: str = "price"

    # A model row needs these above zero and not NULL ...
    positive_columns: tuple[str, ...] = (
        "price",
        "zipcode",
        "bedrooms",
        "beds",
        "bathrooms",
        "accommodates",
    )
    # ... and these present.
    required_columns: tuple[str, ...] = ("property_type",)

    rule_levels: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_RULE_LEVELS))

    @property
    def feature_columns(self) -> tuple[str, ...]:
        """Model columns fed to the regression: all but the id, label and day keys."""
        skip = {"id", self.label_column, *self.partition_columns}
        return tuple(c for c in self.model_columns if c not in skip)


LISTINGS = ListingsSpec()
