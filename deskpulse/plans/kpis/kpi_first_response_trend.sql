SELECT * EXCLUDE (measured_cases) FROM response_days
