-- Each account's overlapping engagements merged into spells.
-- uses: sound_engagements
WITH covered AS (
    SELECT a.opportunityid, a.accountid, a.start_date, a.stop, count(*) AS team,
           min(b.start_date) = a.start_date AS opens
    FROM sound_engagements a
    JOIN sound_engagements b
      ON b.accountid = a.accountid AND a.start_date BETWEEN b.start_date AND b.stop
    GROUP BY a.opportunityid, a.accountid, a.start_date, a.stop
), spells AS (
    SELECT accountid, spell_start, nullif(max(stop), 'infinity') AS spell_end,
           count(*) AS engagements, max(team) AS peak_engagements
    FROM (SELECT *, max(start_date) FILTER (opens)
                        OVER (PARTITION BY accountid ORDER BY start_date) AS spell_start
          FROM covered)
    GROUP BY accountid, spell_start
)
SELECT *, date_sub('day', lag(spell_end) OVER (PARTITION BY accountid ORDER BY spell_start),
                   spell_start) AS idle_days
FROM spells
