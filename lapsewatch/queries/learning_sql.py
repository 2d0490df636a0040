"""DuckDB SQL for the mixture model, the only model with a fully deterministic fit."""

from lapsewatch.queries.marketplace_sql import ACTIVE_DAYS

GAP_MIXTURE_FIT = f"""
    WITH RECURSIVE posters AS MATERIALIZED (
        SELECT shipper_id, count(*) - 1 AS active, max(post_day) - min(post_day) - active AS silent,
               unnest([1, 2, 3]) AS class_id
        FROM ({ACTIVE_DAYS}) WHERE post_day >= DATE '2016-06-01'
        GROUP BY shipper_id HAVING active > 0),
    fit(iteration, class_id, weight, daily_rate, n_shippers) AS (
        SELECT 0, unnest([1, 2, 3]), 1 / 3, unnest([0.5, 0.1, 0.02])::DOUBLE, 0::BIGINT
        UNION ALL
        SELECT iteration + 1, class_id, avg(member),
               coalesce(sum(member * active) / nullif(sum(member * (active + silent)), 0),
                        daily_rate),
               count(*)
        FROM (SELECT *, odds / sum(odds) OVER (PARTITION BY shipper_id) AS member
              FROM (SELECT *, exp(evidence - max(evidence) OVER (PARTITION BY shipper_id)) AS odds
                    FROM (SELECT *, ln(greatest(weight, 1e-300)) + active * ln(daily_rate)
                                    + silent * ln(greatest(1 - daily_rate, 1e-300)) AS evidence
                          FROM fit JOIN posters USING (class_id) WHERE iteration < 20)))
        GROUP BY iteration, class_id, daily_rate)
    SELECT class_id, weight, daily_rate, n_shippers FROM fit WHERE iteration = 20"""
