"""The six dimensions of the star schema and their predefined members."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    """A campaign dimension. Each predefined member's ID is its 1-based position in `listed`."""

    name: str
    record_column: str
    table: str
    name_column: str
    listed: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    def listed_id(self, normalised_name: Column) -> Column:
        """Return the fixed ID for a lower-cased, trimmed name, or null if it is not a predefined member."""
        return self._translate(normalised_name, range(1, len(self.listed) + 1)).cast(
            "bigint"
        )

    def listed_name(self, normalised_name: Column) -> Column:
        """Return the display name for a lower-cased, trimmed name, or null if it is not a predefined member."""
        return self._translate(normalised_name, self.listed)

    def derive(
        self, func: Callable[[Column], Column], normalised_name: Column
    ) -> Column:
        """Apply an expensive function to a name. Catalyst constant-folds it for predefined members, which cover most rows."""
        precomputed = [func(F.lit(name.lower())) for name in self.listed]
        return F.coalesce(
            self._translate(normalised_name, precomputed), func(normalised_name)
        )

    def _translate(self, normalised_name: Column, values: Sequence) -> Column:
        entries = [
            F.lit(item)
            for name, value in zip(self.listed, values)
            for item in (name.lower(), value)
        ]
        return F.try_element_at(F.create_map(*entries), normalised_name)


# Accepted values for each dimension, in ID order.
CAMPAIGN_TYPE = Dimension(
    name="campaign_type",
    record_column="campaign_type",
    table="dim_campaign",
    name_column="campaign_type_name",
    listed=("Email", "Influencer", "Display", "Social Media", "Search"),
)
COMPANY = Dimension(
    name="company",
    record_column="company",
    table="dim_company",
    name_column="company_name",
    listed=(
        "Innovate Industries",
        "NexGen Systems",
        "Alpha Innovations",
        "DataTech Solutions",
        "TechCorp",
    ),
)
AUDIENCE = Dimension(
    name="audience",
    record_column="target_audience",
    table="dim_target_audience",
    name_column="audience_type",
    listed=("Men 18-24", "Women 35-44", "Men 25-34", "All Ages", "Women 25-34"),
)
CHANNEL = Dimension(
    name="channel",
    record_column="channel_used",
    table="dim_channel",
    name_column="channel_type",
    listed=("Google Ads", "YouTube", "Facebook", "Instagram", "Email", "Website"),
)
LANGUAGE = Dimension(
    name="language",
    record_column="language",
    table="dim_language",
    name_column="language_type",
    listed=("Spanish", "German", "French", "Mandarin", "English"),
)
CUSTOMER_SEGMENT = Dimension(
    name="customer_segment",
    record_column="customer_segment",
    table="dim_customer_segment",
    name_column="customer_segment_type",
    listed=(
        "Health & Wellness",
        "Fashionistas",
        "Outdoor Adventurers",
        "Foodies",
        "Tech Enthusiasts",
    ),
)

DIMENSIONS = (CAMPAIGN_TYPE, COMPANY, AUDIENCE, CHANNEL, LANGUAGE, CUSTOMER_SEGMENT)
