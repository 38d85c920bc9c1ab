"""Writers: topics, warehouse tables, the search index and the CSV archive."""
