"""Statistical models trained on the incidents. Each is fitted with aggregations, so training scales like a rollup."""
