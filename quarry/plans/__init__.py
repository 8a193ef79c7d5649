"""Jobs over the stored tables; each query takes (spark, base folder)."""
