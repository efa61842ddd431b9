SELECT *, CASE WHEN status = 'empty' THEN concat_ws(': ', status || ' response', message) END AS refusal
FROM (${response_status})
