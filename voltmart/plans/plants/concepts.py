"""The fixed codes of the plant register, and the columns of the published profile."""

# Installation type ids for a whole plant and for a single generating unit.
PLANT_INSTALLATION = 3
UNIT_INSTALLATION = 4

# Concept ids used by the reports.
REGION = 312
STATUS = 744
CONNECTION_BUSES = 783
START_DATE = 803
GROSS_MW = 844
OWN_USE_PCT = 845
NET_MW = 846
MINIMUM_MW = 847
EAST = 1804
NORTH = 1805
MAP_ZONE = 2897

# Concept ids included in the profile.
PROFILE_CONCEPTS = (
    311,
    312,
    313,
    314,
    744,
    783,
    803,
    844,
    845,
    846,
    847,
    848,
    849,
    850,
    851,
    1418,
    1460,
    1580,
    1629,
    1630,
    1631,
    1632,
    1633,
    1635,
    1790,
    1791,
    1804,
    1805,
    2897,
)

# Profile columns sourced from the plant register and its lookup tables.
MASTER_COLUMNS = (
    "id_central",
    "centralnombre",
    "empresanombre",
    "propietario",
    "gruponombre",
    "comunanombre",
    "centraltiponombre",
    "centralnemotecnico",
    "centraldescripcion",
)

# Concept labels published as profile columns, in output order. The catalog defines the mapping from concept
# to label. The last label has two spaces before its parenthesis.
PROFILE_LABELS = (
    "Estado (operativa/en pruebas/en construcción)",
    "11.1.2 Puntos de conexión al SI a través de los cuales inyecta energía.",
    "11.1.4 Potencia máxima bruta, para cada tipo de combustible que pueda operar",
    "11.1.5 Consumos propios como % de la potencia máxima bruta",
    "11.1.6 Capacidad máxima, potencia neta efectiva",
    "11.1.7 Potencia mínima técnica, para cada combustible que pueda operar",
    "11.1.11 Fecha de entrada en operación",
    "Distribuidora",
    "Diagrama PQ equivalente de la central",
    "10.1.35 Tipo de conversión de energía",
    "10.1.35 Convencional / ERNC",
    "11.1.35 Combustible (solo para termoeléctricas)",
    "10.1.35 Medio de generación según DS 125-2019 y DS 88-2020",
    "11.1.38 Tipo de tecnología de la central",
    "11.1.38 Región",
    "11.1.8 Provincia",
    "11.1.8 Comuna",
    "11.1.38 Número de comunas de emplazamiento",
    "11.1.38 Sala de máquinas: comuna",
    "11.1.38 Bocatoma: comuna",
    "11.1.38 Represa: comuna",
    "11.1.38 Embalse comuna 1",
    "11.1.38 Embalse comuna 2",
    "11.1.38 Embalse comuna 3",
    "11.1.39 Coordenada este",
    "11.1.39 Coordenada norte",
    "11.1.39 Zona o huso [ej: 18H, 19J]",
    "11.1.40 Parámetros de partida y detención",
    "1 Diagrama unilineal, señalando capacidad nominal de equipos primarios  (*.dwg y *.pdf)",
)
