SELECT sensor_id, count(*) AS pair_count, regr_slope(lux, shortwave_radiation) AS slope,
    regr_intercept(lux, shortwave_radiation) AS intercept,
    if(count(DISTINCT lux) > 1, corr(lux, shortwave_radiation) ** 2, NULL) AS r_squared
FROM {{parts/daytime_pairs}}
GROUP BY sensor_id
HAVING count(DISTINCT shortwave_radiation) > 1
