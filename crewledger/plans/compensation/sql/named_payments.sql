SELECT *, trim(regexp_replace(element_name_ru, ' +', ' ', 'g'), ' ') AS element_name FROM payments
