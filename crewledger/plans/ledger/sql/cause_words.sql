SELECT * FROM (
    VALUES ('hire', 'найм'), ('termination', 'увольнение'),
           ('intern_to_staff', 'найм стажера'), ('staff_to_intern', 'увольнение в стажеры'),
           ('leave_start', 'уход в декрет'), ('leave_return', 'выход из декрета'),
           ('outstaff_to_staff', 'найм из Outstaff'), ('staff_to_outstaff', 'увольнение в Outstaff'),
           ('headcount_change', 'изменение численности'),
           ('transfer_with_budget', 'перевод c бюджетом'), ('transfer_without_budget', 'перевод без бюджетa'),
           ('new', 'новый'), ('replacement', 'замена')
) AS words (code, word)
