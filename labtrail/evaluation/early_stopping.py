"""Select the number of boosting iterations from a validation curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labtrail.functions.literals import quote_identifier
from labtrail.operators.frames import aggregate, derive


def find_best_iterations(
    curves: DataFrame, by: Sequence[str], patiences: Sequence[int]
) -> DataFrame:
    """Apply early stopping to curves of `roc_auc` by `iteration`, once per patience value.

    Only a strictly higher AUC counts as an improvement; the first iteration always does. The
    search ends at `stop_iteration`, after `patience` consecutive iterations without improvement or
    at the end of the curve. Returns the `by` columns, `patience`, `best_iteration`, `best_auc`,
    `stop_iteration` and the `curve` up to that point. Curve length is bounded by the maximum
    number of trees, so each curve fits in one task.
    """
    keys = [*by, "patience"]
    window = f"PARTITION BY {', '.join(map(quote_identifier, keys))} ORDER BY iteration"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    # A null AUC (-1) ranks below any valid AUC but above the initial best value (-2).
    auc_expr = "coalesce(roc_auc, -1)"
    patiences_sql = ", ".join(str(int(patience)) for patience in sorted(set(patiences)))
    df = curves.selectExpr("*", f"explode(array({patiences_sql})) AS patience")
    for step in (
        {
            "improves": f"{auc_expr} > coalesce(max({auc_expr}) OVER ({preceding_window}), -2)"
        },
        {"best_so_far": f"max(IF(improves, iteration, NULL)) OVER ({running_window})"},
        {
            "given_up": f"bool_or(iteration - best_so_far >= patience) OVER ({preceding_window})"
        },
    ):
        df = derive(df, step)
    return aggregate(
        df.filter("given_up IS NOT TRUE"),
        keys,
        {
            "best_iteration": "max(best_so_far)",
            "best_auc": "max(roc_auc)",
            "stop_iteration": "max(iteration)",
            "curve": "sort_array(collect_list(struct(iteration, roc_auc))).roc_auc",
        },
    )
