SELECT count(*) FROM IDENTIFIER(:step_name) WHERE IDENTIFIER(:id) IS NULL
