"""Find cliques of near-duplicates without pairwise comparisons.

The centre of a neighbourhood is the c shingles present in a majority of its sets. Two sets missing
m and m' of those, with e and e' extra shingles, have an intersection of at least c - m - m' and a
union of at most c + e + e'. So all sets for which (c - 2m) / (c + 2e) meets the Jaccard similarity
threshold also meet it pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.sharing import fence, join_lookup


def find_central_sets(
    assignments: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the `assignments` close enough to their neighbourhood's centre to match pairwise."""
    members = assignments.select("doc_id", "neighbourhood").join(sets, "doc_id")
    overlaps = join_lookup(
        members, _compute_centres(members), ["neighbourhood"]
    ).select(
        *assignments.columns,
        F.size("centre").cast("bigint").alias("whole"),
        F.size(F.array_intersect("shingles", "centre")).alias("common"),
    )
    centre_size = F.col("whole")
    overlap = F.col("common")
    missing = centre_size - overlap
    extra = F.col("size") - overlap
    is_central = 100 * (centre_size - 2 * missing) >= threshold_pct * (
        centre_size + 2 * extra
    )
    return fence(overlaps).filter(is_central).select(*assignments.columns).distinct()


def _compute_centres(members: DataFrame) -> DataFrame:
    """Compute each neighbourhood's `centre`, whose size is less than twice the mean set size."""
    set_counts = members.groupBy("neighbourhood").agg(F.count("*").alias("sets"))
    exploded = members.select("neighbourhood", F.explode("shingles").alias("shingle"))
    shingle_counts = exploded.groupBy("neighbourhood", "shingle").agg(
        F.count("*").alias("holders")
    )
    majority_shingles = join_lookup(
        shingle_counts, set_counts, ["neighbourhood"]
    ).filter(2 * F.col("holders") > F.col("sets"))
    return majority_shingles.groupBy("neighbourhood").agg(
        F.collect_list("shingle").alias("centre")
    )
