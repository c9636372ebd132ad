SELECT IDENTIFIER(:key) FROM IDENTIFIER(:step_name) GROUP BY 1 HAVING count(*) > 1
