"""Queries on machine relationships: correlated failures, standbys, duplicates and lineage."""

from pyspark.sql import DataFrame, SparkSession

from upledger.analytics import boxes, failover, identity, redundancy, standby
from upledger.plans.sql_terms import (
    UPTIME_METRICS_CTES,
    SESSIONS_CTES,
    SPANS_CTES,
    merged_spans_ctes,
)
from upledger.sources.tables import Tables

_ROOM_SESSIONS = f"""{SESSIONS_CTES},
roomed AS (
    SELECT room_id, machine_id, s, e, next_s
    FROM sessions JOIN machines USING (machine_id) WHERE room_id IS NOT NULL
)"""

_CO_FAILURES = f"""{_ROOM_SESSIONS},
stops AS (
    SELECT *, count(*) OVER (PARTITION BY machine_id) AS n
    FROM (SELECT DISTINCT room_id, machine_id, e // 60 AS stop FROM roomed)
),
pairs AS (
    SELECT a.machine_id AS machine_a, b.machine_id AS machine_b, room_id, count(*) AS shared_stops,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM stops a JOIN stops b USING (room_id, stop) WHERE a.machine_id < b.machine_id
    GROUP BY 1, 2, 3, a.n, b.n HAVING count(*) >= 3
)"""


def co_failure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-room machines that repeatedly fail together and should not replicate each other."""
    tables = Tables(spark, data_dir)
    return redundancy.co_failure_pairs(tables.feed, tables.machines)


CO_FAILURE_PAIRS_SQL = f"WITH {_CO_FAILURES} SELECT * FROM pairs"


def failure_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into failure domains, the connected components of the co-failure graph."""
    tables = Tables(spark, data_dir)
    return redundancy.failure_domains(tables.feed, tables.machines)


FAILURE_DOMAINS_SQL = f"""WITH RECURSIVE {_CO_FAILURES},
edges AS (
    SELECT machine_a AS a, machine_b AS b FROM pairs
    UNION ALL SELECT machine_b, machine_a FROM pairs
),
reach AS (
    SELECT a, a AS b FROM edges
    UNION SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a
)
SELECT a AS machine_id, (SELECT count(*) FROM edges WHERE edges.a = reach.a) AS links,
       min(b) AS domain_id, count(*) AS domain_size
FROM reach GROUP BY a"""


def standby_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each machine, find the same-room standby that would best have covered its downtime."""
    tables = Tables(spark, data_dir)
    return standby.standby_partners(tables.feed, tables.machines)


STANDBY_PARTNERS_SQL = f"""WITH {_ROOM_SESSIONS},
best AS (
    SELECT g.machine_id, p.machine_id AS partner_id,
           sum(least(g.next_s, p.e) - greatest(g.e, p.s))::BIGINT AS covered
    FROM roomed g JOIN roomed p ON g.room_id = p.room_id AND p.s < g.next_s AND p.e > g.e
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY g.machine_id ORDER BY covered DESC, partner_id) = 1
)
SELECT machine_id, partner_id, down_seconds, coalesce(covered, 0) AS covered_seconds,
       covered_seconds / down_seconds AS covered_share
FROM (SELECT machine_id, sum(next_s - e)::BIGINT AS down_seconds FROM roomed GROUP BY machine_id)
LEFT JOIN best USING (machine_id) WHERE down_seconds > 0"""


def room_cover_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to five machines per room to maximize a replicated service's uptime."""
    tables = Tables(spark, data_dir)
    return redundancy.room_cover_sets(tables.feed, tables.machines)


def _greedy_pick_cte(n: int) -> str:
    """Build ``picks_n``: the previous picks plus the machine adding the most coverage per room."""
    return f"""
chosen_{n} AS (
    SELECT machine_id AS rec, room_id, s, e FROM roomed SEMI JOIN picks_{n - 1} USING (machine_id)
),{merged_spans_ctes(f"covered_{n}", f"chosen_{n}", "room_id")},
picks_{n} AS MATERIALIZED (
    FROM picks_{n - 1}
    UNION ALL
    SELECT room_id, {n}, machine_id, sum(seconds)::BIGINT AS added
    FROM (SELECT room_id, machine_id, e - s AS seconds FROM roomed
          UNION ALL
          SELECT r.room_id, machine_id, greatest(r.s, c.s) - least(r.e, c.e)
          FROM roomed r JOIN covered_{n} c ON c.room_id = r.room_id AND c.s < r.e AND c.e > r.s)
    GROUP BY room_id, machine_id HAVING added > 0
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY added DESC, machine_id) = 1
)"""


ROOM_COVER_SETS_SQL = f"""WITH {_ROOM_SESSIONS},
picks_0 AS (
    SELECT room_id, 0 AS pick_no, machine_id, 0::BIGINT AS added_seconds FROM roomed WHERE false
),{",".join(map(_greedy_pick_cte, range(1, 6)))}
SELECT *,
       (sum(added_seconds) OVER (PARTITION BY room_id ORDER BY pick_no))::BIGINT AS covered_seconds
FROM picks_5"""


def room_quorum_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's availability for quorum sizes of one to five machines."""
    tables = Tables(spark, data_dir)
    return redundancy.room_quorums(tables.feed, tables.machines)


ROOM_QUORUM_AVAILABILITY_SQL = f"""WITH {_ROOM_SESSIONS},
levels AS (
    SELECT room_id, sum(sum(change)) OVER in_time AS level, lead(t) OVER in_time - t AS seconds
    FROM (SELECT room_id, unnest([s, e]) AS t, unnest([1, -1]) AS change FROM roomed)
    GROUP BY room_id, t WINDOW in_time AS (PARTITION BY room_id ORDER BY t)
)
SELECT room_id, quorum, sum(if(level >= quorum, seconds, 0))::BIGINT AS up_seconds,
       up_seconds / sum(seconds) AS availability
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS quorum FROM levels) GROUP BY room_id, quorum"""


def failover_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failover to each room's longest-running machine and return placements and waits."""
    tables = Tables(spark, data_dir)
    return failover.simulate_failover(tables.feed, tables.machines)


FAILOVER_REPLAY_SQL = f"""WITH RECURSIVE {_ROOM_SESSIONS},
choices AS MATERIALIZED (FROM roomed),
stays AS (
    SELECT DISTINCT room_id, 0::BIGINT AS stay_no, NULL::BIGINT AS machine_id,
           NULL::BIGINT AS start_s, NULL::BIGINT AS end_s, NULL::BIGINT AS waited_seconds
    FROM choices
    UNION ALL
    SELECT room_id, stay_no + 1, choices.machine_id, greatest(s, end_s), e,
           greatest(s, end_s) - end_s
    FROM stays JOIN choices USING (room_id) WHERE end_s IS NULL OR e > end_s
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY s, choices.machine_id) = 1
)
FROM stays WHERE stay_no > 0"""


def twin_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate machines: pairs of ids that share most of their start times."""
    return identity.find_duplicate_machines(Tables(spark, data_dir).feed)


# Exact result. The Spark query may rarely miss a pair near the threshold but has no false positives.
SIMILAR_STARTS_SQL = f"""WITH {SPANS_CTES},
starts AS (
    SELECT *, count(*) OVER (PARTITION BY machine_id) AS n
    FROM (SELECT DISTINCT machine_id, s FROM up) QUALIFY n >= 10
)
SELECT a.machine_id AS machine_a, b.machine_id AS machine_b, count(*) AS shared_starts,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM starts a JOIN starts b USING (s) WHERE a.machine_id < b.machine_id
GROUP BY 1, 2, a.n, b.n HAVING similarity >= 0.7"""


def machine_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replacement chain to its root machine and compute availability per lineage."""
    tables = Tables(spark, data_dir)
    return identity.resolve_lineages(tables.feed, tables.machines)


MACHINE_LINEAGE_SQL = f"""WITH RECURSIVE {UPTIME_METRICS_CTES},
descent AS (
    SELECT machine_id, machine_id AS root_id, 0 AS depth
    FROM machines m WHERE NOT EXISTS (FROM machines WHERE machine_id = m.replaces_id)
    UNION ALL
    SELECT m.machine_id, root_id, depth + 1
    FROM descent JOIN machines m ON m.replaces_id = descent.machine_id
),
lines AS (
    SELECT root_id, coalesce(sum(seconds), 0)::BIGINT AS lineage_seconds,
           count(DISTINCT day_no) AS lineage_days,
           lineage_days >= 300 AND lineage_seconds / lineage_days >= 3600 AS lineage_qualified
    FROM descent LEFT JOIN counted USING (machine_id) GROUP BY root_id
)
SELECT machine_id, root_id, depth, lineage_seconds, lineage_days, lineage_qualified
FROM machines LEFT JOIN descent USING (machine_id) LEFT JOIN lines USING (root_id)"""


def shared_id_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the up intervals of shared ids into one plausible history per physical machine."""
    return boxes.split_shared_ids(Tables(spark, data_dir).feed)
