SELECT row_id, pos, geo_hour_demand_mean AS demand
FROM $typical_demand_forecast
JOIN $test_order USING (row_id)
