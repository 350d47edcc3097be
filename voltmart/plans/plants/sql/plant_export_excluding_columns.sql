select id_central, centralnombre, centralnemotecnico, id_propietario, id_coordinado, id_comuna, id_centraltipo
from centrales
