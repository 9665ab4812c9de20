"""P-values computed with the Apache Commons Math special functions bundled with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, lit, when

from panelkit.functions.syntax import ColumnOrName, as_column

# Smaller p-values are reported as 0 to avoid implying more precision than the models support.
MIN_P_VALUE = 1e-9

# At or above these degrees of freedom, Student's t matches the normal to the reported precision.
NORMAL_APPROX_DOF = 100_000_000


def normal_p_value(statistic: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``statistic`` under the standard normal distribution."""
    statistic = as_column(statistic)
    p_value = _call_special_function("Erf", "erfc", F.abs(statistic) / math.sqrt(2))
    return when(statistic.isNotNull(), _zero_small_p_value(p_value))


def student_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value under Student's t distribution; null unless ``dof`` > 0."""
    statistic = as_column(statistic)
    dof = as_column(dof).cast("double")
    beta_x = dof / (dof + statistic * statistic)
    p_value = _call_special_function(
        "Beta", "regularizedBeta", beta_x, dof / 2, lit(0.5)
    )
    return when(dof >= NORMAL_APPROX_DOF, normal_p_value(statistic)).when(
        statistic.isNotNull() & (dof > 0), _zero_small_p_value(p_value)
    )


def f_test_p_value(
    statistic: ColumnOrName, dof_num: ColumnOrName, dof_den: ColumnOrName
) -> Column:
    """Return the upper-tail F-test p-value, given numerator and denominator degrees of freedom."""
    statistic, dof_num, dof_den = (
        as_column(c).cast("double") for c in (statistic, dof_num, dof_den)
    )
    beta_x = dof_den / (dof_den + dof_num * statistic)
    p_value = _call_special_function(
        "Beta", "regularizedBeta", beta_x, dof_den / 2, dof_num / 2
    )
    return when(
        statistic.isNotNull() & (dof_num > 0) & (dof_den > 0),
        _zero_small_p_value(p_value),
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return java_method(java_class, lit(method_name), *args).cast("double")


def _zero_small_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
