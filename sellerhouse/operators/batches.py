"""Split a stored feed into batches by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into ``num_batches`` equal time intervals of ``arrival_col``, oldest first.

    Each row belongs to exactly one batch. Rows with a null timestamp go in the last batch.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    min_time, max_time = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_time == max_time:
        return [df]
    batches = []
    for batch_number in range(1, num_batches):
        cutoff = min_time + (max_time - min_time) / num_batches * batch_number
        is_before_cutoff = col(arrival_col) < lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        batches.append(df.where(is_before_cutoff))
        df = df.where(~is_before_cutoff | isnull(arrival_col))
    return [*batches, df]
