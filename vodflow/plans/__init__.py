"""Jobs and reports. Each public function takes (spark, data folder) and returns a DataFrame."""
