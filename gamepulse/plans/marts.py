"""Core tables and dashboard marts.

Chart statistics per tag or genre are computed from a per-game chart
summary (rank sum, rank count, best rank, highest peak) instead of the
literal many-to-many join of label rows with chart days: the join then
multiplies one row per game instead of one row per game and day, and the
mean rank is recovered exactly as a ratio of weighted sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.dedupe import first_per_key
from gamepulse.operators.nested import platform_tokens
from gamepulse.operators.sketches import approx_distinct

STAT_COLUMNS = ["game_count", "avg_rank", "max_peak", "best_rank"]


def rankings(staged_chart: DataFrame, staged_stats: DataFrame) -> DataFrame:
    """Each game's chart days with its current name, price (dollars) and developer."""
    stats = staged_stats.select("appid", "name", "price", "developer")
    chart = staged_chart.select("appid", "rank", "peak_in_game", "date_added")
    return chart.join(stats, "appid", "inner").select(
        "appid", "name", "price", "developer", "rank", "peak_in_game", "date_added")


def _list_pairs(staged_rows: DataFrame, list_name: str, value, out: str) -> DataFrame:
    items = staged_rows.select("appid", F.explode(F.col(f"_list_{list_name}")).alias("_x"))
    return items.select("appid", value(F.col("_x")).alias(out))


def game_genres(staged_rows: DataFrame) -> DataFrame:
    """(appid, category) per genre element of each staged listing; the genre is its description."""
    return _list_pairs(staged_rows, "genres", lambda x: x["description"], "category")


def game_categories(staged_rows: DataFrame) -> DataFrame:
    """(appid, category) per category element of each staged listing."""
    return _list_pairs(staged_rows, "categories", lambda x: x["description"], "category")


def game_dlc(staged_rows: DataFrame) -> DataFrame:
    """(appid, dlc) per add-on id of each staged listing, as decimal text."""
    return _list_pairs(staged_rows, "dlc", lambda x: x.cast("string"), "dlc")


def tag_history_rows(tags: DataFrame) -> DataFrame:
    """The vote-count history columns of tag rows."""
    return tags.select("appid", "tag", "user_count")


def tag_chart_pairs(tag_history: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Every tag row with every chart day of its game; tags of uncharted games keep NULLs."""
    chart = staged_chart.select("appid", "rank", "peak_in_game", "date_added")
    return tag_history.select("appid", "tag", "user_count").join(chart, "appid", "left")


def chart_summary(staged_chart: DataFrame) -> DataFrame:
    """Per charted game: rank sum and count, best rank and highest peak."""
    return staged_chart.groupBy("appid").agg(
        F.sum("rank").alias("_rank_sum"), F.count("rank").alias("_rank_n"),
        F.min("rank").alias("_best"), F.max("peak_in_game").alias("_peak"))


def chart_stats_by(labels: DataFrame, label: str, staged_chart: DataFrame) -> DataFrame:
    """Chart statistics per label over (label row, chart day) pairs.

    ``labels`` holds (appid, label) rows, repeats allowed: a game weighs by its
    label rows times its chart days, exactly as the literal left join would.
    Label rows are first reduced to (label, appid, copies), so a hot label
    (carried by most games) is pre-aggregated map-side before any shuffle.
    """
    copies = labels.groupBy(label, "appid").agg(F.count("*").alias("_copies"))
    joined = copies.join(chart_summary(staged_chart), "appid", "left")
    weighted = F.col("_copies") * F.col("_rank_sum")
    return joined.groupBy(label).agg(
        F.count("*").cast("bigint").alias("game_count"),
        F.try_divide(F.sum(weighted), F.sum(F.col("_copies") * F.col("_rank_n")))
        .cast("double").alias("avg_rank"),
        F.max("_peak").alias("max_peak"),
        F.min("_best").alias("best_rank"))


def tag_stats(tag_history: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Per tag: games carrying it, mean rank, highest peak and best rank."""
    return chart_stats_by(tag_history.select("appid", "tag"), "tag", staged_chart).select(
        "tag", "game_count", "avg_rank", "max_peak", "best_rank")


def genre_chart_stats(genres: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Per store genre (NULL its own group): games, mean rank, best rank, highest peak."""
    return chart_stats_by(genres.select("appid", "category"), "category", staged_chart).select(
        "category", "game_count", "avg_rank", "best_rank", "max_peak")


def release_year_chart_stats(staged_store: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Per release year (0: unknown): games, mean rank, best rank, highest peak."""
    years = staged_store.select("appid", F.col("release_date_year").alias("release_year"))
    return chart_stats_by(years, "release_year", staged_chart).select(
        "release_year", "game_count", "avg_rank", "best_rank", "max_peak")


def platform_counts(staged_store: DataFrame) -> DataFrame:
    """Distinct games per platform token, most common first."""
    tokens = platform_tokens(staged_store)
    counts = tokens.groupBy("platform").agg(F.countDistinct("appid").alias("game_count"))
    return counts.orderBy(F.col("game_count").desc(), F.col("platform").asc())


def approx_platform_counts(staged_store: DataFrame) -> DataFrame:
    return approx_distinct(platform_tokens(staged_store), "platform", "appid", "approx_game_count")


def approx_tag_game_counts(tags: DataFrame) -> DataFrame:
    return approx_distinct(tags, "tag", "appid", "approx_game_count")


def dashboard_summary(tag_summary: DataFrame, platforms: DataFrame) -> DataFrame:
    """Every tag summary with every platform count; tags survive an empty platform table.

    The platform side holds one row per platform label and is small by
    construction (labels come from three flags), so it is broadcast and the
    tag side is never shuffled.
    """
    p = platforms.select("platform", F.col("game_count").alias("platform_game_count"))
    return tag_summary.join(F.broadcast(p), F.lit(True), "left").select(
        "tag", "game_count", "avg_rank", "platform", "platform_game_count")


def games_overview(staged_rows: DataFrame, developers: DataFrame, genres: DataFrame,
                   categories: DataFrame, tags: DataFrame, clean_stats: DataFrame) -> DataFrame:
    """The wide per-game overview, one row per combination of its matched rows.

    Every join is on appid, so after the first shuffle the multiplied rows stay
    in their partitions; only the narrow right-hand sides are shuffled. The
    developer rows only add multiplicity, so they are reduced to a count.
    """
    listing = staged_rows.select(
        "appid", "name", "platforms", "description", "metacritic", "recommendations",
        "is_free", "release_date", "achievements_number")
    dev_counts = developers.groupBy("appid").agg(F.count("*").alias("_devs"))
    base = (listing.join(dev_counts, "appid", "left")
            .withColumn("_dev", F.explode(F.array_repeat(F.lit(1), F.greatest(
                F.coalesce(F.col("_devs"), F.lit(0)), F.lit(1)).cast("int"))))
            .drop("_devs", "_dev"))
    stats = clean_stats.select("appid", "developer", "price", "publisher")
    out = (base
           .join(genres.select("appid", F.col("category").alias("genre")), "appid", "left")
           .join(categories.select("appid", "category"), "appid", "left")
           .join(tags.select("appid", "tag", "user_count"), "appid", "left")
           .join(stats, "appid", "left"))
    return out.select("appid", "name", "platforms", "description", "metacritic",
                      "recommendations", "is_free", "release_date", "achievements_number",
                      "developer", "genre", "category", "tag", "user_count", "price", "publisher")


# Reference SQL (DuckDB dialect) building blocks: the staged chart, the first
# build of the tag history, the staged statistics and the platform text.
_STAGED_CHART = """
SELECT appid, rank, peak_in_game, date_added FROM (
  SELECT *, row_number() OVER (
    PARTITION BY appid, date_added
    ORDER BY rank ASC NULLS LAST, peak_in_game DESC NULLS LAST, _row_id ASC NULLS LAST) AS r
  FROM chart_history WHERE appid IS NOT NULL) WHERE r = 1"""
_TAG_ROWS = """
SELECT appid, unnest(map_keys(tags)) AS tag, unnest(map_values(tags)) AS user_count
FROM game_stats WHERE tags IS NOT NULL
UNION ALL SELECT appid, 'UNK', CAST(-1 AS BIGINT) FROM game_stats WHERE tags IS NULL"""
_PLATFORMS = """
SELECT appid, concat_ws(' ', CASE WHEN platform.windows THEN 'platform__windows' END,
                             CASE WHEN platform.linux THEN 'platform__linux' END,
                             CASE WHEN platform.mac THEN 'platform__mac' END) AS platforms
FROM store_listings"""

# Reference SQL of the rankings: chart days joined with current statistics.
RANKINGS_SQL = f"""
WITH c AS ({_STAGED_CHART}),
s AS (SELECT appid, coalesce(name, '') AS name, coalesce(price, 0) / 100.0 AS price,
             coalesce(developer, '') AS developer FROM game_stats)
SELECT c.appid, s.name, s.price, s.developer, c.rank, c.peak_in_game, c.date_added
FROM c JOIN s ON c.appid = s.appid
"""

# Reference SQL of the tag-history first build.
TAG_HISTORY_SQL = f"SELECT appid, tag, user_count FROM ({_TAG_ROWS})"

# Reference SQL of the tag rows paired with chart days.
TAG_CHART_PAIRS_SQL = f"""
WITH t AS ({_TAG_ROWS}), c AS ({_STAGED_CHART})
SELECT t.appid, t.tag, t.user_count, c.rank, c.peak_in_game, c.date_added
FROM t LEFT JOIN c ON t.appid = c.appid
"""

# Reference SQL of the chart statistics per tag, over the literal pairs.
TAG_STATS_SQL = f"""
WITH t AS ({_TAG_ROWS}), c AS ({_STAGED_CHART})
SELECT t.tag, CAST(count(DISTINCT t.appid) AS BIGINT) AS game_count,
       CAST(avg(c.rank) AS DOUBLE) AS avg_rank, max(c.peak_in_game) AS max_peak,
       min(c.rank) AS best_rank
FROM t LEFT JOIN c ON t.appid = c.appid GROUP BY t.tag
"""

# Reference SQL of the genre pairs, category pairs and add-on pairs.
GAME_GENRES_SQL = "SELECT appid, (unnest(genres)).description AS category FROM store_listings"
GAME_CATEGORIES_SQL = "SELECT appid, (unnest(categories)).description AS category FROM store_listings"
GAME_DLC_SQL = "SELECT appid, CAST(unnest(dlc) AS VARCHAR) AS dlc FROM store_listings"

# Reference SQL of the chart statistics per genre.
GENRE_CHART_STATS_SQL = f"""
WITH g AS ({GAME_GENRES_SQL}), c AS ({_STAGED_CHART})
SELECT g.category, CAST(count(DISTINCT g.appid) AS BIGINT) AS game_count,
       CAST(avg(c.rank) AS DOUBLE) AS avg_rank, min(c.rank) AS best_rank,
       max(c.peak_in_game) AS max_peak
FROM g LEFT JOIN c ON g.appid = c.appid GROUP BY g.category
"""

# Reference SQL of the platform tokens and counts.
PLATFORM_TOKENS_SQL = f"""
SELECT appid, platform FROM (
  SELECT appid, trim(lower(unnest(regexp_split_to_array(platforms, '[\\s,]+')))) AS platform
  FROM ({_PLATFORMS})) WHERE platform <> ''
"""
PLATFORM_COUNTS_SQL = f"""
SELECT platform, CAST(count(DISTINCT appid) AS BIGINT) AS game_count
FROM ({PLATFORM_TOKENS_SQL}) GROUP BY platform ORDER BY game_count DESC, platform
"""

# Reference SQL of the dashboard pairs of tag summaries and platform counts.
DASHBOARD_SUMMARY_SQL = f"""
SELECT a.tag, a.game_count, a.avg_rank, p.platform, p.game_count AS platform_game_count
FROM ({TAG_STATS_SQL}) a LEFT JOIN ({PLATFORM_COUNTS_SQL}) p ON true
"""


def rank_movers(history: DataFrame, top: int = 10) -> DataFrame:
    """Per chart day, the ``top`` biggest climbers and fallers against last week's rank.

    Reruns are collapsed first (lowest rank, then highest peak per game and day).
    ``movement`` is last week's rank minus today's (positive = climbed); games with
    last week's rank 0 are new entries and are listed apart, ranked by today's rank.
    The per-day top-k keeps at most ``top`` rows per day and direction before the
    shuffle, so no day is collected whole.
    """
    day_rows = first_per_key(
        history.filter(F.col("appid").isNotNull() & F.col("rank").isNotNull()),
        ["appid", "date_added"],
        [F.col("rank").asc(), F.col("peak_in_game").desc_nulls_last(), F.col("_row_id").asc_nulls_last()])
    moves = day_rows.select(
        "date_added", "appid", "rank", "last_week_rank",
        F.when(F.col("last_week_rank") > 0, F.col("last_week_rank") - F.col("rank")).alias("movement"),
        F.when(F.col("last_week_rank") == 0, F.lit("new"))
        .when(F.col("last_week_rank") > F.col("rank"), F.lit("up"))
        .when(F.col("last_week_rank") < F.col("rank"), F.lit("down"))
        .otherwise(F.lit("same")).alias("direction"))
    order = (F.when(F.col("direction") == "new", F.col("rank"))
             .otherwise(-F.abs(F.col("movement"))))
    place = F.row_number().over(Window.partitionBy("date_added", "direction")
                                .orderBy(order, F.col("rank"), F.col("appid")))
    ranked = moves.filter(F.col("direction") != "same").withColumn("place", place)
    return ranked.filter(F.col("place") <= top).withColumn("place", F.col("place").cast("bigint"))


def developer_chart_stats(developers: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Per developer of the listings: games, mean rank, best rank and highest peak.

    ``developers`` holds (appid, developer) rows; a game with the same developer
    listed twice weighs twice, as in the literal pairing with chart days.
    """
    return chart_stats_by(developers.select("appid", "developer"), "developer", staged_chart).select(
        "developer", "game_count", "avg_rank", "best_rank", "max_peak")


# Reference SQL of the chart statistics per listed developer.
DEVELOPER_CHART_STATS_SQL = f"""
WITH d AS (SELECT appid, unnest(developers) AS developer FROM store_listings),
c AS ({_STAGED_CHART})
SELECT d.developer, CAST(count(DISTINCT d.appid) AS BIGINT) AS game_count,
       CAST(avg(c.rank) AS DOUBLE) AS avg_rank, min(c.rank) AS best_rank,
       max(c.peak_in_game) AS max_peak
FROM d LEFT JOIN c ON d.appid = c.appid GROUP BY d.developer
"""


def tag_trend(tag_history: DataFrame, staged_chart: DataFrame) -> DataFrame:
    """Per tag and chart week (weeks start on Monday): charted games, mean rank, best rank.

    Chart days are first reduced to one row per game and week, and tag rows to
    (tag, game, copies), so the join multiplies one row per game and week; the
    mean rank weighs every (tag row, chart day) pair, as the literal pairing would.
    """
    weekly = staged_chart.withColumn("week", F.date_trunc("week", F.col("date_added"))).groupBy(
        "appid", "week").agg(F.sum("rank").alias("_rank_sum"), F.count("rank").alias("_rank_n"),
                             F.min("rank").alias("_best"))
    copies = tag_history.groupBy("tag", "appid").agg(F.count("*").alias("_copies"))
    joined = copies.join(weekly, "appid", "inner")
    return joined.groupBy("tag", "week").agg(
        F.count("*").cast("bigint").alias("games"),
        F.try_divide(F.sum(F.col("_copies") * F.col("_rank_sum")),
                     F.sum(F.col("_copies") * F.col("_rank_n"))).cast("double").alias("avg_rank"),
        F.min("_best").alias("best_rank")).select(
        "tag", F.col("week").cast("timestamp_ntz").alias("week"), "games", "avg_rank", "best_rank")


# Reference SQL of the weekly tag trend over the literal (tag row, chart day) pairs.
TAG_TREND_SQL = f"""
WITH t AS ({_TAG_ROWS}), c AS ({_STAGED_CHART})
SELECT t.tag, date_trunc('week', c.date_added) AS week,
       CAST(count(DISTINCT t.appid) AS BIGINT) AS games, CAST(avg(c.rank) AS DOUBLE) AS avg_rank,
       min(c.rank) AS best_rank
FROM t JOIN c ON t.appid = c.appid GROUP BY t.tag, date_trunc('week', c.date_added)
"""


def price_band(price):
    """The band label of a price in dollars (10 and 30 fall in '10-30'; NULL is unknown)."""
    return (F.when(price.isNull(), F.lit("unknown")).when(price == 0, F.lit("free")).when(price < 10, F.lit("under 10"))
            .when(price <= 30, F.lit("10-30")).otherwise(F.lit("over 30")))


def genre_price_bands(genres: DataFrame, stats: DataFrame) -> DataFrame:
    """Per store genre and price band: games, and their mean positive review share.

    A game counts once per genre however often the genre is listed; the share of a
    game is positive / (positive + negative), and games without reviews have none.
    ``stats`` holds stored statistics, where an unknown price is still NULL.
    """
    pairs = genres.select("appid", F.col("category").alias("genre")).distinct()
    stats = stats.select("appid", (F.col("price") / 100).alias("price"), "positive", "negative")
    total = F.col("positive") + F.col("negative")
    joined = pairs.join(stats, "appid", "inner").select(
        "genre", price_band(F.col("price")).alias("price_band"),
        F.when(total > 0, F.col("positive") / total).alias("_share"))
    return joined.groupBy("genre", "price_band").agg(
        F.count("*").alias("games"), F.avg("_share").alias("positive_share"))


# Reference SQL of the genre price bands.
GENRE_PRICE_BANDS_SQL = f"""
WITH g AS (SELECT DISTINCT appid, category AS genre FROM ({GAME_GENRES_SQL})),
s AS (SELECT appid, price / 100.0 AS price, positive, negative FROM game_stats)
SELECT genre,
       CASE WHEN price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free' WHEN price < 10 THEN 'under 10'
            WHEN price <= 30 THEN '10-30' ELSE 'over 30' END AS price_band,
       CAST(count(*) AS BIGINT) AS games,
       avg(CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END)
         AS positive_share
FROM g JOIN s ON g.appid = s.appid
GROUP BY genre, price_band
"""
