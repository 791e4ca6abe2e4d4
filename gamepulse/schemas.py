"""Fixed schemas of the landed feeds and the stored tables.

Schemas are DDL strings. Every table is read with an explicit schema, so an empty or all-NULL batch
keeps its columns and no scan has to infer types.
"""

from __future__ import annotations

LANDING = "request_id bigint, fetched_at timestamp_ntz, body string"

CHART_HISTORY = (
    "_row_id string, appid bigint, rank bigint, last_week_rank bigint, "
    "peak_in_game bigint, date_added timestamp_ntz, _load_id string")

GAME_STATS_BUSINESS = (
    "appid bigint, name string, date_added timestamp_ntz, developer string, "
    "publisher string, score_rank string, positive bigint, negative bigint, "
    "userscore double, owners string, average_forever bigint, "
    "average_2weeks bigint, median_forever bigint, median_2weeks bigint, "
    "price bigint, initialprice bigint, discount string, ccu bigint, "
    "languages string, genre string, tags map<string,bigint>")
GAME_STATS = GAME_STATS_BUSINESS + ", _row_id string, _load_id string"

STORE_LISTINGS_BUSINESS = (
    "appid bigint, type string, name string, date_added timestamp_ntz, "
    "required_age bigint, is_free boolean, dlc array<bigint>, "
    "controller_support string, about_the_game string, "
    "detailed_description string, short_description string, "
    "supported_languages string, reviews string, header_image string, "
    "capsule_image string, website string, "
    "requirements map<string,string>, developers array<string>, "
    "publishers array<string>, price_overview map<string,string>, "
    "platform struct<windows:boolean,linux:boolean,mac:boolean>, "
    "metacritic bigint, "
    "categories array<struct<id:string,description:string>>, "
    "genres array<struct<id:string,description:string>>, "
    "recommendations bigint, achievements_number bigint, "
    "release_date string, coming_soon boolean")
STORE_LISTINGS = STORE_LISTINGS_BUSINESS + ", _row_id string, _load_id string"

CLEAN_STATS = (
    "appid bigint, name string, date_added timestamp_ntz, developer string, publisher string, "
    "positive bigint, negative bigint, average_2weeks bigint, median_2weeks bigint, price double, "
    "initialprice double, discount double, ccu bigint, languages string, genre string, "
    "tags map<string,bigint>, owners_lower_range bigint, owners_upper_range bigint")
CLEAN_LISTINGS = (
    "name string, appid bigint, date_added timestamp_ntz, required_age bigint, is_free boolean, "
    "description string, platforms string, metacritic bigint, recommendations bigint, "
    "achievements_number bigint, release_date timestamp_ntz, _load_id string, _row_id string, reviews string, "
    "controller_support bigint, english boolean, release_date_year bigint, "
    "release_date_month bigint, release_date_day bigint")
# The five lists of a listing, as clean listings carry them.
LISTS = ("genres array<struct<id:string,description:string>>, "
         "categories array<struct<id:string,description:string>>, "
         "developers array<string>, publishers array<string>, dlc array<bigint>")

TABLES = {
    "chart_feed": LANDING,
    "stats_feed": LANDING,
    "store_feed": LANDING,
    "chart_history": CHART_HISTORY,
    "game_stats": GAME_STATS,
    "store_listings": STORE_LISTINGS,
}


def names(ddl: str) -> list[str]:
    """Column names of a ``name type, ...`` schema string, in order."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append(ddl[start:i].split()[0])
            start = i + 1
    return out


GAME_STATS_COLUMNS = names(GAME_STATS_BUSINESS)
STORE_LISTINGS_COLUMNS = names(STORE_LISTINGS_BUSINESS)

# The five list columns of a listing that the loader splits into child tables.
CHILD_LISTS = ("genres", "categories", "developers", "publishers", "dlc")
