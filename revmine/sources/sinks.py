"""Writers for the job outputs: tables, ordered CSV, a one-object JSON report, and text reports.

No writer replaces anything: a path that exists already is refused.
Outputs are ordinary Spark part files written in parallel; the row order of an ordered
CSV comes from a range-partitioned global sort, so part files concatenated in name order
give the ordered table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.functions.columns import python_tuple_text
from revmine.session import work_path


def save_table(df: DataFrame, name: str, path: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Store a result as Parquet and return the stored table.

    Without a ``path`` it goes to a fresh folder, called after ``name``, in the shared work folder.
    """
    path = path or work_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_with_report(df: DataFrame, name: str, report: Callable[[DataFrame, str], None], out_dir: str | None = None) -> DataFrame:
    """Store a result under ``table`` and write its ``report`` from the stored rows.

    The result is computed once. Without an ``out_dir`` both go to a fresh work folder.
    """
    out_dir = (out_dir or work_path(df.sparkSession, name)).rstrip("/")
    table = save_table(df, name, f"{out_dir}/table")
    report(table, f"{out_dir}/report")
    return table


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, drop: list[str] | None = None,
              single_file: bool = False) -> None:
    """Header CSV ordered by ``order_by`` (columns in ``drop`` are used for ordering only)."""
    out = df.orderBy(*order_by) if order_by else df
    if drop:
        out = out.drop(*drop)
    if single_file:
        out = out.coalesce(1)
    out.write.option("header", "true").csv(path)


def write_json_report(one_row: DataFrame, path: str) -> None:
    """A one-row DataFrame as a single JSON object (one part file)."""
    one_row.coalesce(1).write.json(path)


def itemset_report_lines(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Report text: ``Candidates:`` then ``Frequent Itemsets:``, one line per itemset size.

    A line lists the size's itemsets in order, each as a Python tuple literal, separated
    by commas, and is followed by a blank line. Sections and sizes are ordered by ``line``.
    """
    def section(df: DataFrame, order: int, title: str) -> DataFrame:
        per_size = (df.groupBy("size")
                    .agg(F.array_sort(F.collect_list(F.struct("items", python_tuple_text(F.col("items")).alias("t"))))
                         .alias("xs"))
                    .select(F.lit(order).alias("sec"), F.col("size"),
                            F.concat(F.array_join(F.transform("xs", lambda x: x["t"]), ","), F.lit("\n")).alias("value")))
        head = df.sparkSession.createDataFrame([(order, 0, title)], "sec int, size int, value string")
        return head.unionByName(per_size)
    return section(candidates, 0, "Candidates:").unionByName(section(frequent, 1, "Frequent Itemsets:"))


def write_itemset_report(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write the itemset report as one text file."""
    lines = itemset_report_lines(candidates, frequent).orderBy("sec", "size").select("value")
    lines.coalesce(1).write.text(path)


def betweenness_report_lines(scores: DataFrame) -> DataFrame:
    """``('u', 'v'), score`` per edge, in rank order (``rank`` kept for ordering)."""
    text = F.format_string("('%s', '%s'), %s", F.col("src"), F.col("dst"), F.col("betweenness").cast("string"))
    return scores.select("rank", text.alias("value"))


def write_betweenness_report(scores: DataFrame, path: str) -> None:
    """Write one line per edge, highest betweenness first."""
    betweenness_report_lines(scores).orderBy("rank").select("value").write.text(path)


def community_report_lines(membership: DataFrame) -> DataFrame:
    """``'a', 'b', ...`` per community: members ascending; communities by size, then first member."""
    groups = membership.groupBy("community").agg(F.array_sort(F.collect_list("vertex")).alias("members"))
    quoted = F.transform("members", lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return groups.select(F.size("members").alias("n"), F.col("members")[0].alias("first"),
                         F.array_join(quoted, ", ").alias("value"))


def write_community_report(membership: DataFrame, path: str) -> None:
    """Write one line per community in report order."""
    community_report_lines(membership).orderBy("n", "first").select("value").write.text(path)
