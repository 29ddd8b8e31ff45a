SELECT line_id, usd_per_eur, total_euro_amount, euros_unit_price FROM screened_lines
