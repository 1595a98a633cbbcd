-- Sessions starting at the same station in the same clock hour.
WITH s AS ({sessions})
SELECT sessionID, stationID, hour_slot, queue_length_proxy, isCongested FROM s
