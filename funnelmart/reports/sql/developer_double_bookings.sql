-- Engagements that overlap another of the same developer, compared pair by pair.
-- uses: sound_engagements, opportunity_link_ids
WITH booked AS (
    SELECT * FROM sound_engagements JOIN opportunity_link_ids USING (opportunityid)
    WHERE stop > start_date
)
SELECT a.opportunityid, a.dev_id, a.start_date, a.end_date, count(*) AS clashes,
       min(greatest(a.start_date, b.start_date)) AS first_clash_time
FROM booked a
JOIN booked b
  ON b.dev_id = a.dev_id AND b.opportunityid <> a.opportunityid
 AND a.start_date < b.stop AND b.start_date < a.stop
GROUP BY ALL
