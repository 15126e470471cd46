"""Movie and viewer similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import affinity, lookalikes
from reeltally.plans.sql_parts import KNOWN_EVENTS
from reeltally.sources import tables

_SEEN = """seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM (
        SELECT DISTINCT user_id, movie_id FROM user_events
        WHERE action = 'play' AND user_id IS NOT NULL AND movie_id IS NOT NULL
    )
)"""

CO_VIEWED_MOVIES_SQL = f"""
    WITH {_SEEN},
    pairs AS (
        SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers,
            count(*) / (a.audience + b.audience - count(*)) AS similarity
        FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY 1, 2, a.audience, b.audience HAVING count(*) >= 2
    )
    SELECT movie_id, row_number() OVER w::INTEGER AS place, other_movie_id, shared_viewers, similarity
    FROM pairs WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) QUALIFY place <= 10
"""


def co_viewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie, by audience overlap."""
    return affinity.co_viewed_movies(tables.events(spark, data_dir))


MOVIE_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_SEEN},
    best AS MATERIALIZED (SELECT movie_id, other_movie_id FROM ({CO_VIEWED_MOVIES_SQL}) WHERE place = 1),
    links AS (FROM best UNION SELECT other_movie_id, movie_id FROM best),
    reached AS (
        SELECT DISTINCT movie_id, movie_id AS member FROM seen
        UNION SELECT r.movie_id, l.other_movie_id FROM reached r JOIN links l ON l.movie_id = r.member
    )
    SELECT movie_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies into connected components, linking each to its nearest neighbour by audience overlap."""
    return affinity.movie_clusters(tables.events(spark, data_dir))


FREQUENT_MOVIE_SETS_SQL = f"""
    WITH {_SEEN},
    common AS (
        SELECT *, audience / users AS own FROM (SELECT *, count(DISTINCT user_id) OVER () AS users FROM seen)
        WHERE audience >= 5 AND audience * 200 >= users
    ),
    sets AS (
        SELECT a.movie_id AS first_movie, b.movie_id AS second_movie, NULL AS third_movie, a.users,
            a.own * b.own AS chance
        FROM common a JOIN common b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        UNION ALL
        SELECT a.movie_id, b.movie_id, c.movie_id, a.users, a.own * b.own * c.own
        FROM common a JOIN common b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        JOIN common c ON b.user_id = c.user_id AND b.movie_id < c.movie_id
    )
    SELECT first_movie, second_movie, third_movie, count(*) AS viewers, viewers / users AS support,
        support / chance AS lift
    FROM sets GROUP BY 1, 2, 3, users, chance HAVING viewers >= 5 AND viewers * 200 >= users
"""


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or three movies played by the same users, with their support and lift."""
    return affinity.frequent_movie_sets(tables.events(spark, data_dir))


MOVIE_FLOW_RANK_SQL = f"""
    WITH RECURSIVE plays AS (
        SELECT lag(movie_id) OVER (PARTITION BY user_id ORDER BY timestamp, movie_id) AS source, movie_id
        FROM (SELECT DISTINCT user_id, timestamp, movie_id FROM {KNOWN_EVENTS} WHERE action = 'play')
    ),
    links AS MATERIALIZED (
        SELECT source, movie_id, count(*) AS weight FROM plays WHERE source <> movie_id GROUP BY ALL
    ),
    scores AS (
        SELECT movie_id, (SELECT coalesce(sum(weight), 0) FROM links l WHERE l.movie_id = m.movie_id) AS in_weight,
            (SELECT coalesce(sum(weight), 0) FROM links l WHERE l.source = m.movie_id) AS out_weight,
            1 / count(*) OVER () AS score, 0 AS step
        FROM (SELECT DISTINCT movie_id FROM plays) m
        UNION ALL
        SELECT movie_id, in_weight, out_weight,
            (0.15 + 0.85 * sum(if(out_weight = 0, score, 0)) OVER ()) / count(*) OVER () + 0.85 * coalesce(got, 0),
            step + 1
        FROM scores LEFT JOIN (
            SELECT l.movie_id, sum(score * weight / out_weight) AS got
            FROM links l JOIN scores s ON s.movie_id = l.source GROUP BY 1
        ) USING (movie_id)
        WHERE step < 20
    )
    SELECT movie_id, in_weight::BIGINT AS in_weight, out_weight::BIGINT AS out_weight, score
    FROM scores WHERE step = 20
"""


def movie_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by PageRank over the graph of play transitions between them."""
    return affinity.movie_flow_rank(tables.events(spark, data_dir))


def approx_similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest-neighbour viewers for each user."""
    return lookalikes.similar_viewers(tables.events(spark, data_dir))
