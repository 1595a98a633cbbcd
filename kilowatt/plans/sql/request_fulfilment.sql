-- Energy requests met and departures kept, per station with and without congestion.
WITH s AS ({sessions}), r AS (
    SELECT *, CASE WHEN regexp_full_match(requestedDeparture, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(requestedDeparture, 6), '%d %b %Y %H:%M:%S GMT') END AS said
    FROM s WHERE stationID IS NOT NULL AND kWhRequested IS NOT NULL AND NOT isnan(kWhRequested)
)
SELECT stationID, isCongested, count(*) AS sessions, count(*) FILTER (kWhDelivered >= kWhRequested) AS fulfilled,
    avg(CASE WHEN kWhDelivered >= kWhRequested THEN 0 ELSE kWhRequested - kWhDelivered END) AS mean_shortfall_kwh,
    count(said) AS with_departure, count(*) FILTER (disconnectTime < said) AS left_early, count(*) FILTER (disconnectTime > said) AS overstayed
FROM r GROUP BY stationID, isCongested
