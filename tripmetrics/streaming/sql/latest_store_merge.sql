SELECT * FROM final_cache
