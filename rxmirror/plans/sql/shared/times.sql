ngaycapsodangky, ngayhethansodangky, ngaygiahansodangky, creationtime, lastmodificationtime
