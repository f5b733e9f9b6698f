"""DuckDB SQL for the only non-random query in `holdfast.queries.sampling`."""

from holdfast.datasets import SHOP
from holdfast.queries.common_sql import customers

FIRST_N = f"""
    SELECT row_number() OVER (ORDER BY customer_id)::INT AS place, * FROM ({customers(SHOP)})
    QUALIFY place <= 300"""
