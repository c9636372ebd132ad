SELECT * FROM feed WHERE load_date BETWEEN :first_night AND :last_night
