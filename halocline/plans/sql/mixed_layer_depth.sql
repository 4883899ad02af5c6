SELECT platform_number, cycle_number, top.temp AS reference_temp,
    min(p.pres) FILTER (p.pres > 10 AND abs(p.value - top.temp) > 0.2) AS base_pres,
    arg_min(p.value, p.pres) FILTER (p.pres > 10 AND abs(p.value - top.temp) > 0.2) AS base_temp,
    max(p.pres) AS deepest_pres
FROM interpolated top JOIN points p USING (platform_number, cycle_number)
WHERE top.pres = 10 AND top.temp IS NOT NULL AND p.quantity = 'temp'
GROUP BY 1, 2, 3
