SELECT (row_number() OVER (ORDER BY fetched_at DESC, id DESC))::INT AS place, * FROM exchange_rates QUALIFY place <= 8
