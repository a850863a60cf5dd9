"""The jobs: each public function takes (spark, source_dir, **params) and returns a DataFrame."""
