SELECT *, CASE WHEN status IN ('malformed', 'error') THEN concat_ws(': ', status || ' response', message) END AS refusal
FROM (${response_status})
