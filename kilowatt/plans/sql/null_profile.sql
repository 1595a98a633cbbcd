-- Rows and missing values (NULL, or NaN in floating columns) per column of the raw sessions and the panel.
WITH panel AS ({panel})
SELECT 'raw_sessions' AS dataset, 'sessionID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "sessionID" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'record_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "record_id" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'clusterID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "clusterID" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'stationID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "stationID" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'siteID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "siteID" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'spaceID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "spaceID" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'connectionTime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "connectionTime" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'disconnectTime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "disconnectTime" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'doneChargingTime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "doneChargingTime" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'kWhDelivered' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "kWhDelivered" IS NULL OR isnan("kWhDelivered")) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'userID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "userID" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'WhPerMile' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "WhPerMile" IS NULL OR isnan("WhPerMile")) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'kWhRequested' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "kWhRequested" IS NULL OR isnan("kWhRequested")) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'milesRequested' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "milesRequested" IS NULL OR isnan("milesRequested")) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'minutesAvailable' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "minutesAvailable" IS NULL OR isnan("minutesAvailable")) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'requestedDeparture' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "requestedDeparture" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'timezone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timezone" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'paymentRequired' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "paymentRequired" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'modifiedAt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "modifiedAt" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'userInputs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "userInputs" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'export_meta' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "export_meta" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'range_end' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "range_end" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'range_start' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "range_start" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'min_kWh' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "min_kWh" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'site' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "site" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'export_items' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "export_items" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'raw_sessions' AS dataset, 'userID_copy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "userID_copy" IS NULL) AS null_count FROM charge_sessions
UNION ALL SELECT 'panel' AS dataset, 'timestamp_idx' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp_idx" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'gridID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "gridID" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'occupancy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "occupancy" IS NULL OR isnan("occupancy")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "price" IS NULL OR isnan("price")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'duration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "duration" IS NULL OR isnan("duration")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'volume' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "volume" IS NULL OR isnan("volume")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "count" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'fast_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "fast_count" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'slow_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "slow_count" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'area' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "area" IS NULL OR isnan("area")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'lon' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lon" IS NULL OR isnan("lon")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'la' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "la" IS NULL OR isnan("la")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'CBD' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CBD" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'dynamic_pricing' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "dynamic_pricing" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'hour' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "hour" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'minute' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "minute" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'day_of_week' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "day_of_week" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'day_of_month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "day_of_month" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "month" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "date" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'is_weekend' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_weekend" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'time_of_day' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "time_of_day" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'is_peak_hr' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_peak_hr" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'charger_util_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "charger_util_rate" IS NULL OR isnan("charger_util_rate")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'est_kwh_per_session' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "est_kwh_per_session" IS NULL OR isnan("est_kwh_per_session")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'actual_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "actual_price" IS NULL OR isnan("actual_price")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'revenue_per_session' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "revenue_per_session" IS NULL OR isnan("revenue_per_session")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'energy_cost_per_kWh' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "energy_cost_per_kWh" IS NULL OR isnan("energy_cost_per_kWh")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'demand_supply_ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "demand_supply_ratio" IS NULL OR isnan("demand_supply_ratio")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'queue_length_proxy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "queue_length_proxy" IS NULL OR isnan("queue_length_proxy")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'occupancy_density' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "occupancy_density" IS NULL OR isnan("occupancy_density")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'is_congested' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_congested" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'is_underutilized' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_underutilized" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'pricing_zone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "pricing_zone" IS NULL) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'rolling_3h_volume' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "rolling_3h_volume" IS NULL OR isnan("rolling_3h_volume")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'actual_total_revenue' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "actual_total_revenue" IS NULL OR isnan("actual_total_revenue")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'baseline_total_revenue' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "baseline_total_revenue" IS NULL OR isnan("baseline_total_revenue")) AS null_count FROM panel
UNION ALL SELECT 'panel' AS dataset, 'actual_vs_baseline' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "actual_vs_baseline" IS NULL OR isnan("actual_vs_baseline")) AS null_count FROM panel
