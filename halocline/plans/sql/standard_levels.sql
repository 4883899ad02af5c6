SELECT platform_number, cycle_number, pres, temp, psal FROM interpolated
