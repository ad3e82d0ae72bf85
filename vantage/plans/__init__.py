"""End-to-end reports over the stored tables.

Each public function takes a Spark session and the folder holding the
tables and returns a lazy DataFrame; ``run_*`` functions also write results.
"""
