"""Request validation in DuckDB SQL."""

from lapsewatch.plans.common_sql import REQUESTS_CTE

VALIDATE_REQUESTS = f"WITH {REQUESTS_CTE} SELECT request_id, route, outcome, n_customers, bad_features FROM judged"
