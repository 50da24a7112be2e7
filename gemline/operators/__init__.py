"""Generic operators: dedup, dimension joins, ranking, comparison, quality rules."""

from gemline.operators.compare import diff
from gemline.operators.dedup import dedup
from gemline.operators.joins import BROADCAST_ROW_LIMIT, join_dimension, small_side
from gemline.operators.ranking import rank_desc, top_k

__all__ = ["BROADCAST_ROW_LIMIT", "dedup", "diff", "join_dimension", "rank_desc", "small_side", "top_k"]
