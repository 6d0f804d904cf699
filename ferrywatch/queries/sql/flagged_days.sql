SELECT * FROM site_day_core WHERE any_flag
