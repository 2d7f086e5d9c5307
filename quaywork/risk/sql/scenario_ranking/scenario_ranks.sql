-- Ranks all scenarios by their worst total; ties share a rank.
-- One rank() over everything would be one task. Instead a rank adds up the scenarios in lower
-- powers of two, of which there are few, in lower bands of the same power, and lower in its band.
WITH amounts AS (
    SELECT value_band(worst_pl) AS band, worst_pl AS amount, count(*) AS scenarios
    FROM risk.scenario_worst
    WHERE worst_pl IS NOT NULL
    GROUP BY band, amount
),

powers AS (
    SELECT power, sum(sum(scenarios)) OVER (ORDER BY power) - sum(scenarios) AS below_power
    FROM (SELECT band >> 10 AS power, scenarios FROM amounts)
    GROUP BY power
),

bands AS (
    SELECT
        band,
        below_power + sum(scenarios) OVER (PARTITION BY power ORDER BY band) - scenarios
            AS below_band
    FROM (SELECT band, sum(scenarios) AS scenarios FROM amounts GROUP BY band)
    JOIN powers ON power = band >> 10
),

ranks AS (
    SELECT
        amount,
        1 + below_band + sum(scenarios) OVER (PARTITION BY band ORDER BY amount) - scenarios
            AS scenario_rank
    FROM amounts JOIN bands USING (band)
)

SELECT scenarioid, line_count, worst_pl, scenario_rank
FROM risk.scenario_worst JOIN ranks ON amount = worst_pl
