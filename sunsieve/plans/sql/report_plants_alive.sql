SELECT plant_id, total_records AS window_count, last_window FROM ${report_plant_arrivals}
