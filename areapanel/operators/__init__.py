"""DataFrame operators shared by the studies."""

from areapanel.operators.reshape import (
    keep_columns,
    period_suffixed_view,
    require_columns,
    unpivot_periods,
)
from areapanel.operators.tiles import bivariate_class, quantile_tile, tile_of_rank, with_rank
from areapanel.operators.pairs import pair_periods
from areapanel.operators.versions import apply_in_order, latest_versions
from areapanel.operators.geo import (
    attach_boundaries,
    change_layer_names,
    inherit_catalog,
    level_layer_names,
    register_layers,
    select_geo_layers,
)

__all__ = [
    "apply_in_order",
    "attach_boundaries",
    "bivariate_class",
    "change_layer_names",
    "inherit_catalog",
    "keep_columns",
    "latest_versions",
    "level_layer_names",
    "pair_periods",
    "period_suffixed_view",
    "quantile_tile",
    "register_layers",
    "require_columns",
    "select_geo_layers",
    "tile_of_rank",
    "unpivot_periods",
    "with_rank",
]
