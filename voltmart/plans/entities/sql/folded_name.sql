trim(regexp_replace(regexp_replace(translate(lower(name), 'áéíóúüñ', 'aeiouun'), '[\x{0300}-\x{036f}]', '', 'g'),
                    '[^a-z0-9]+', ' ', 'g'), ' ')
