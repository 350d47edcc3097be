select id_propietario as id from centrales where id_propietario is not null
union
select id_centrocontrol from centrales where id_centrocontrol is not null
