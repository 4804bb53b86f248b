SELECT request_id, received_at, endpoint, rejection FROM {{request_customers}} WHERE rejection IS NOT NULL
