-- Per cleaned session: utilisation, revenue, idle cost, calendar parts, flags, sensitivity.
WITH s AS ({sessions})
SELECT sessionID, charger_util_rate, revenue_per_session, energy_cost_per_kWh, revenue_per_kWh, idle_opportunity_cost,
    date, hour, day_of_week, month, is_weekend, is_peak_hour, time_of_day, user_info_available, user_inputs_available, price_sensitivity
FROM s
