"""Whole jobs over landed tables. Each public function takes a session and the folder that holds
the landed tables, and returns the job's result as a DataFrame."""
