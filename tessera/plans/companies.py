"""Company reference data: listings, ticker conflicts, identities and master merges.

``companies`` is the company master as loaded; it has no key, and the same
ticker may be spelled in different case, carry blanks or be shared by two
securities. ``staged_company_lines`` is a new delivery of company CSV
files (see ``tessera.plans.loads``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.json import parse_json_text
from tessera.operators.components import connected_components
from tessera.operators.latest import latest_per_key
from tessera.operators.versioned import VersionedTable
from tessera.plans.loads import COMPANY_COLUMNS, company_csv_load
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def ticker_key(ticker):
    """Ticker compared loosely: surrounding blanks removed, upper case."""
    return F.upper(F.trim(ticker))


def company_ticker_conflicts(companies: DataFrame) -> DataFrame:
    """Tickers (compared loosely) claimed by two or more company ids."""
    keyed = (companies.withColumn("ticker", ticker_key(F.col("primary_ticker")))
             .filter(F.col("ticker").isNotNull() & (F.col("ticker") != "")))
    out = keyed.groupBy("ticker").agg(
        F.sort_array(F.collect_set("company_id")).alias("company_ids"),
        F.sort_array(F.collect_set("primary_ticker")).alias("spellings"),
        F.count("*").alias("rows"))
    return out.filter(F.size("company_ids") >= 2)


def _listings(companies: DataFrame) -> DataFrame:
    """One row per element of each row's global ticker array, with its position."""
    parsed = companies.select("company_id", parse_json_text(F.col("global_tickers")).alias("g"))
    items = parsed.select("company_id", F.posexplode(
        F.try_variant_get(F.col("g"), "$", "array<variant>")).alias("position", "item"))
    is_string = F.schema_of_variant(F.col("item")) == "STRING"
    listing = F.when(is_string, F.try_variant_get(F.col("item"), "$", "string")) \
        .otherwise(F.to_json(F.col("item")))
    return items.select("company_id", F.col("position").cast("int").alias("position"),
                        listing.alias("listing"))


def company_listing_explode(companies: DataFrame) -> DataFrame:
    """Each company's global ticker list as one row per listing, split into ticker and exchange."""
    colon = F.instr(F.col("listing"), ":")
    return _listings(companies).select(
        "company_id", "position", "listing",
        F.when(colon > 0, F.expr("substring(listing, 1, instr(listing, ':') - 1)"))
        .otherwise(F.col("listing")).alias("ticker"),
        F.when(colon > 0, F.expr("substring(listing, instr(listing, ':') + 1)")).alias("exchange"))


def security_identity_groups(companies: DataFrame) -> DataFrame:
    """Group company ids linked by a shared ticker or global listing, transitively.

    Every id sharing a key is linked to the key's smallest id (a star), so
    the edge count grows with the rows rather than with pairs per key.
    """
    ids = companies.select(F.col("company_id").alias("id")).distinct()
    by_ticker = companies.select(F.col("company_id").alias("id"),
                                 F.concat(F.lit("t:"), ticker_key(F.col("primary_ticker")))
                                 .alias("k"))
    by_listing = _listings(companies).select(F.col("company_id").alias("id"),
                                             F.concat(F.lit("g:"), F.col("listing")).alias("k"))
    # A ticker that is missing or blank links nothing.
    keyed = by_ticker.union(by_listing).filter(F.col("k").isNotNull() & (F.trim(F.substring("k", 3, 1 << 30)) != "")).distinct()
    hubs = keyed.groupBy("k").agg(F.min("id").alias("hub"))
    edges = keyed.join(hubs, "k").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    comp = connected_components(ids, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("company_id"), F.col("component").alias("group_id"), "group_size")


def preview_limit(companies: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the company table, for a quick look."""
    return companies.select(*COMPANY_COLUMNS).limit(n)


def incoming_winners(lines: DataFrame) -> DataFrame:
    """One staged row per company id: the newest file, then greatest file name and line."""
    loaded = company_csv_load(lines).filter(F.col("company_id").isNotNull())
    modified = lines.groupBy("file_name").agg(F.max("last_modified").alias("last_modified"))
    ranked = loaded.join(modified, "file_name")
    best = ranked.groupBy("company_id").agg(F.max(F.struct(
        "last_modified", "file_name", "line_no",
        *[c for c in COMPANY_COLUMNS if c != "company_id"])).alias("w"))
    return best.select("company_id",
                       *[F.col(f"w.{c}").alias(c) for c in COMPANY_COLUMNS if c != "company_id"])


def company_master_upsert(companies: DataFrame, lines: DataFrame) -> DataFrame:
    """Company master after merging the delivery: staged winners replace rows by id."""
    winners = incoming_winners(lines)
    kept = companies.select(*COMPANY_COLUMNS).join(
        winners.select("company_id"), "company_id", "left_anti")
    return kept.unionByName(winners.select(*COMPANY_COLUMNS))


def staged_vs_master_diff(companies: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each incoming company id as new, changed or the same as in the master."""
    winners = incoming_winners(lines).alias("w")
    master = companies.select(*COMPANY_COLUMNS).alias("m")
    equal = F.lit(True)
    for c in COMPANY_COLUMNS:
        equal = equal & F.col(f"w.{c}").eqNullSafe(F.col(f"m.{c}"))
    matched = winners.join(master, F.col("w.company_id") == F.col("m.company_id"), "left")
    out = matched.groupBy(F.col("w.company_id").alias("company_id")).agg(
        F.count(F.col("m.company_id")).alias("n"),
        F.max(F.when(F.col("m.company_id").isNotNull(), equal)).alias("same"))
    status = (F.when(F.col("n") == 0, "new").when(F.col("same"), "same").otherwise("changed"))
    return out.select("company_id", status.alias("status"))


# ---------------------------------------------------------------------------
# Jobs over the raw tables under ``root``

def company_ticker_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return company_ticker_conflicts(read_table(spark, root, "companies"))


def security_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return security_identity_groups(read_table(spark, root, "companies"))


def company_listing_explode_job(spark: SparkSession, root: str) -> DataFrame:
    return company_listing_explode(read_table(spark, root, "companies"))


def preview_limit_job(spark: SparkSession, root: str) -> DataFrame:
    return preview_limit(read_table(spark, root, "companies"))


def staged_vs_master_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_vs_master_diff(read_table(spark, root, "companies"),
                                 read_table(spark, root, "staged_company_lines"))


def company_master_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivery into a versioned copy of the master in one commit."""
    master = VersionedTable(spark, fresh_dir(spark, "company-master"))
    master.overwrite(read_table(spark, root, "companies").select(*COMPANY_COLUMNS),
                     {"op": "initial"})
    merged = company_master_upsert(master.read(), read_table(spark, root, "staged_company_lines"))
    master.overwrite(merged, {"op": "merge"})
    return master.read()


DETAILS = [c for c in COMPANY_COLUMNS if c != "company_id"]


def delivered_companies(lines: DataFrame) -> DataFrame:
    """What each delivery says about each company: ``company_id, file_name, sent`` and the other company columns.

    Every selected file is one delivery, sent at its last modification. Of several lines of a company in one
    file the last counts.
    """
    loaded = company_csv_load(lines).filter(F.col("company_id").isNotNull())
    sent = lines.groupBy("file_name").agg(F.max("last_modified").alias("sent"))
    return latest_per_key(loaded, ["file_name", "company_id"], ["line_no"], DETAILS).join(sent, "file_name")


def company_delivery_changes(lines: DataFrame) -> DataFrame:
    """Columns of each company that differ from the last delivery that had the company.

    Deliveries follow each other by modification time, then file name. Texts compare exactly, JSON fields without
    the white space between their tokens, and NULL equals only NULL.
    """
    # A company has one row a delivery here, however many lines name it.
    earlier = Window.partitionBy("company_id").orderBy("sent", "file_name")
    pairs = (delivered_companies(lines).withColumn("old", F.lag(F.struct("file_name", *DETAILS)).over(earlier))
             .filter(F.col("old").isNotNull()))
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(c).alias("new_value"))
                        for c in DETAILS])
    changed = F.filter(columns, lambda c: ~c.old_value.eqNullSafe(c.new_value))
    return pairs.select("company_id", "file_name", F.col("old.file_name").alias("previous_file_name"), F.inline(changed)).select(
        "company_id", "file_name", "column_name", "previous_file_name", "old_value", "new_value")


def company_history(lines: DataFrame) -> DataFrame:
    """Every version of each company over all deliveries, with the time from and to which it was valid.

    A version begins with the first delivery that has the company, or with one in which any value differs from the
    last. A delivery that leaves the company out ends nothing; the current version has no end. Of deliveries
    sent at the same time, the last that has the company counts.
    """
    states = latest_per_key(delivered_companies(lines), ["company_id", "sent"], ["file_name"], DETAILS)
    by_time = Window.partitionBy("company_id").orderBy("sent")
    values = F.struct(*DETAILS)
    versions = states.withColumn("old", F.lag(values).over(by_time)).filter(~F.col("old").eqNullSafe(values))
    return versions.select("company_id", F.col("sent").alias("valid_from"), F.lead("sent").over(by_time).alias("valid_to"), *DETAILS)


def company_history_job(spark: SparkSession, root: str) -> DataFrame:
    return company_history(read_table(spark, root, "company_delivery_lines"))


def company_delivery_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return company_delivery_changes(read_table(spark, root, "company_delivery_lines"))


# Reference SQL (DuckDB dialect) for the queries that need no CSV parsing.
COMPANY_TICKER_CONFLICTS_SQL = """
SELECT upper(trim(primary_ticker, ' ')) AS ticker,
       list_sort(list_distinct(list(company_id))) AS company_ids,
       list_sort(list_distinct(list(primary_ticker))) AS spellings,
       count(*) AS rows
FROM companies
WHERE primary_ticker IS NOT NULL AND trim(primary_ticker, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT company_id) >= 2
"""

COMPANY_LISTING_EXPLODE_SQL = """
WITH c AS (
  SELECT company_id, json_extract(global_tickers, '$[*]') AS xs FROM companies
  WHERE json_valid(global_tickers) AND json_type(global_tickers::JSON) = 'ARRAY'),
e AS (
  SELECT company_id, unnest(range(0, len(xs))) AS pos, unnest(xs) AS x FROM c),
l AS (
  SELECT company_id, CAST(pos AS INTEGER) AS position,
         CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
              ELSE json(x)::VARCHAR END AS listing
  FROM e)
SELECT company_id, position, listing,
       CASE WHEN strpos(listing, ':') > 0 THEN substr(listing, 1, strpos(listing, ':') - 1)
            ELSE listing END AS ticker,
       CASE WHEN strpos(listing, ':') > 0 THEN substr(listing, strpos(listing, ':') + 1) END
         AS exchange
FROM l
"""
