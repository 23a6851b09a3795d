"""Online-learning platform: bronze landing, silver typing and enrichment, five gold
marts and ten reports over them."""
