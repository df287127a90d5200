"""Schema-agnostic DataFrame operators the reports are built from."""

from marketlens.operators.aggregates import (
    attach_row,
    expand_counts,
    flag_rate,
    condition_share,
    per_entity_totals,
    per_entity_activity,
    item_penetration,
    catalog_coverage,
    conversion_funnel,
    share_of_total,
    group_mode,
)
from marketlens.operators.events import event_gaps, entity_cadence
from marketlens.operators.profiles import numeric_profile, seasonal_profile, unit_price_profile
from marketlens.operators.outliers import inside_fences, trim_outliers
from marketlens.operators.quantiles import exact_percentiles, percentile_fences
from marketlens.operators.ranking import (
    equal_count_tiers,
    global_rank,
    running_max_before,
    tier_of_rank,
    top_n_per_group,
)

__all__ = [
    "attach_row",
    "numeric_profile",
    "seasonal_profile",
    "unit_price_profile",
    "expand_counts",
    "flag_rate",
    "condition_share",
    "per_entity_totals",
    "per_entity_activity",
    "item_penetration",
    "catalog_coverage",
    "conversion_funnel",
    "share_of_total",
    "group_mode",
    "event_gaps",
    "entity_cadence",
    "inside_fences",
    "trim_outliers",
    "exact_percentiles",
    "percentile_fences",
    "global_rank",
    "tier_of_rank",
    "equal_count_tiers",
    "top_n_per_group",
    "running_max_before",
]
