-- One row per visit: repeated deliveries are copies.
SELECT DISTINCT visit_id, user_id, poi_id, ts, received_ts, source, accuracy_m FROM checkins
