"""Build the zip code reference table and use it to standardise and enrich customers and sellers."""
