SELECT *, year(join_ts)::INT AS join_year, month(join_ts)::INT AS join_month
FROM ${listed_providers}
