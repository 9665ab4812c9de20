"""Linear regression of a case attribute (discharge day by default) on the flat features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.functions.syntax import as_column
from panelkit.models.least_squares import fit_linear
from panelkit.plans.cohort.flat import ATTRIBUTE_PREFIX, feature_names
from panelkit.plans.cohort.tables import CASE
from panelkit.session import materialise

DISCHARGE_DAY = "entlassungtag"


def fit_attribute_model(
    table: DataFrame,
    cases: DataFrame,
    target: str = DISCHARGE_DAY,
    predictors: Sequence[str] | None = None,
) -> DataFrame:
    """Regress an attribute of ``cases`` on the ``predictors`` present in one scale's flat table.

    ``predictors`` defaults to all features sorted by name, excluding the imputed copy of the
    target. The target itself is not imputed, so cases where it is null are excluded. Many
    features are linear combinations of others and are reported as aliased.
    """
    features = feature_names(table)
    if predictors is None:
        predictors = sorted(set(features) - {ATTRIBUTE_PREFIX + target})
    target_df = cases.select(CASE, as_column(target).alias("_target"))
    available = [name for name in predictors if name in features]
    return fit_linear(materialise(table.join(target_df, CASE)), "_target", available)
