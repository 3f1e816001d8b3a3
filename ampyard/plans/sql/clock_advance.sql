-- Each fleet's next clock, and the bookings and plans that stay or go.
WITH clocks AS (
    SELECT fleet_id, (interval_idx + 1) % 96 AS slot_now, interval_idx = 95 AS rolled_over,
        (day_of_week + rolled_over::INT) % 7 AS weekday
    FROM fleets
), booked AS (
    SELECT fleet_id, count(*) AS bookings, count(*) FILTER (rolled_over OR slot_idx < slot_now) AS expired
    FROM bookings JOIN stations USING (station_id) JOIN clocks USING (fleet_id)
    GROUP BY fleet_id
), planned AS (
    SELECT fleet_id, count(*) AS plans FROM car_plans JOIN stations USING (station_id) GROUP BY fleet_id
)
SELECT fleet_id, slot_now AS interval_idx, weekday AS day_of_week,
    printf('%02d:%02d', slot_now // 4, slot_now % 4 * 15) AS time_label, rolled_over,
    coalesce(bookings - expired, 0) AS bookings_kept, coalesce(expired, 0) AS bookings_expired,
    if(rolled_over, 0, coalesce(plans, 0)) AS plans_kept, if(rolled_over, coalesce(plans, 0), 0) AS plans_dropped
FROM clocks LEFT JOIN booked USING (fleet_id) LEFT JOIN planned USING (fleet_id)
